WITH lines AS (
    SELECT map(list(column_name), list(
        CASE WHEN cell NOT IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
            THEN cell END
    )) AS f
    FROM upload_cells
    WHERE file_name = 'team_events.csv'
    GROUP BY line_id
)
SELECT f['event_id'] AS event_id, f['team_id'] AS team_id, f['title'] AS title,
    read_time(f['event_start']) AS event_start_time, read_time(f['event_end']) AS event_end_time,
    CASE WHEN regexp_full_match(f['latitude'], '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
        THEN TRY_CAST(f['latitude'] AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(f['longitude'], '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
        THEN TRY_CAST(f['longitude'] AS DOUBLE) END AS longitude,
    read_time(f['created_at']) AS created_time
FROM lines
