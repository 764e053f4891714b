-- Tables that the other statements share.
WITH staged_teams AS (
    SELECT team_id, team_activity AS activity, country_code, read_time(created_at) AS created_time
    FROM teams
),
staged_memberships AS (
    SELECT membership_id, group_id AS team_id, role_title, read_time(joined_at) AS joined_time
    FROM memberships
),
staged_events AS (
    SELECT event_id, team_id, read_time(event_start) AS event_start_time,
        read_time(event_end) AS event_end_time, latitude, longitude,
        read_time(created_at) AS created_time
    FROM team_events
),
staged_rsvps AS (
    SELECT *, CAST(responded_time AS DATE) AS responded_date
    FROM (
        SELECT event_rsvp_id, event_id, membership_id, rsvp_status, loaded_at,
            TRY_CAST(rsvp_status AS INTEGER) AS rsvp_status_code,
            read_time(responded_at) AS responded_time
        FROM event_rsvps
    )
),
staged_event_changes AS (
    SELECT DISTINCT change_seq, op, changed_at, event_id, team_id,
        read_time(event_start) AS event_start_time, read_time(event_end) AS event_end_time,
        latitude, longitude
    FROM event_changes
    WHERE event_id IS NOT NULL
),
extracted_events AS (
    SELECT extracted_at, event_id, team_id, read_time(event_start) AS event_start_time,
        read_time(event_end) AS event_end_time, latitude, longitude,
        read_time(created_at) AS created_time
    FROM event_extracts
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY extracted_at, event_id
        ORDER BY team_id, event_start_time, event_end_time, latitude, longitude, created_time
    ) = 1
),

-- The least row of each id. Nulls sort last.
one_team AS (
    SELECT * FROM staged_teams
    WHERE team_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY team_id ORDER BY activity, country_code, created_time
    ) = 1
),
one_membership AS (
    SELECT * FROM staged_memberships
    WHERE membership_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY membership_id ORDER BY team_id, role_title, joined_time
    ) = 1
),
one_event AS (
    SELECT * FROM staged_events
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY team_id, event_start_time, event_end_time, latitude, longitude, created_time
    ) = 1
),
located_events AS (
    SELECT e.*, coalesce(b.region_name, 'unknown') AS region
    FROM one_event e
    LEFT JOIN region_bounds b
        ON e.latitude >= b.min_lat AND e.latitude < b.max_lat
        AND e.longitude >= b.min_lon AND e.longitude < b.max_lon
    QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY b.priority, b.region_id) = 1
),
joinings AS (
    SELECT membership_id, min(joined_time) AS joined_time
    FROM staged_memberships
    WHERE membership_id IS NOT NULL AND joined_time IS NOT NULL
    GROUP BY membership_id
),
invitations AS (
    SELECT * FROM staged_rsvps
    WHERE event_id IS NOT NULL AND membership_id IS NOT NULL AND rsvp_status_code IN (0, 1, 2)
),
team_days AS (
    SELECT team_id, CAST(event_start_time AS DATE) AS first_day,
        CAST(event_end_time AS DATE) AS last_day
    FROM staged_events
    WHERE team_id IS NOT NULL AND event_end_time >= event_start_time
),
team_calendar AS (
    SELECT CAST(unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY)) AS DATE)
        AS activity_date
    FROM team_days
),

-- The RSVP table after all captured changes.
last_rsvp_changes AS (
    SELECT * FROM rsvp_changes
    WHERE event_rsvp_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_rsvp_id ORDER BY changed_at DESC, change_seq DESC
    ) = 1
),
changed_rsvps AS (
    SELECT event_rsvp_id, event_id, membership_id, rsvp_status, responded_at,
        NULL AS last_change_seq
    FROM event_rsvps ANTI JOIN last_rsvp_changes USING (event_rsvp_id)
    UNION ALL
    SELECT event_rsvp_id, event_id, membership_id, rsvp_status, responded_at, change_seq
    FROM last_rsvp_changes
    WHERE op <> 'D'
),
staged_changed_rsvps AS (
    SELECT event_id, membership_id, rsvp_status AS rsvp_status_code,
        CAST(read_time(responded_at) AS DATE) AS responded_date
    FROM changed_rsvps
),

-- The other two tables after all their captured changes.
changed_memberships AS (
    SELECT * FROM memberships ANTI JOIN membership_changes USING (membership_id)
    UNION ALL
    SELECT membership_id, group_id, role_title, joined_at FROM membership_changes
    WHERE membership_id IS NOT NULL
    QUALIFY op <> 'D' AND row_number() OVER (
        PARTITION BY membership_id ORDER BY changed_at DESC, change_seq DESC
    ) = 1
),
changed_events AS (
    SELECT * FROM team_events ANTI JOIN event_changes USING (event_id)
    UNION ALL
    SELECT event_id, team_id, event_start, event_end, latitude, longitude, created_at
    FROM event_changes
    WHERE event_id IS NOT NULL
    QUALIFY op <> 'D' AND row_number() OVER (
        PARTITION BY event_id ORDER BY changed_at DESC, change_seq DESC
    ) = 1
),

-- The rollup after a run at noon on 1 December 2024 and one that sees all rows.
first_run_rsvps AS (
    SELECT * FROM staged_rsvps WHERE loaded_at <= TIMESTAMP '2024-12-01 12:00:00'
),
twice_run_rollup AS (
    SELECT * EXCLUDE (run)
    FROM (
        SELECT *, 1 AS run FROM rollup_of(first_run_rsvps)
        UNION ALL
        SELECT *, 2 FROM rollup_of(staged_rsvps)
        WHERE responded_date >= (SELECT max(responded_date) FROM first_run_rsvps)
            OR (SELECT max(responded_date) FROM first_run_rsvps) IS NULL
    )
    QUALIFY row_number() OVER (PARTITION BY event_id, responded_date ORDER BY run DESC) = 1
),

-- The type 2 history of events.
event_turning_points AS (
    SELECT * FROM (
        SELECT event_id, NULL AS changed_at, NULL AS change_seq, FALSE AS deleted, team_id,
            event_start_time, event_end_time, latitude, longitude
        FROM one_event
        UNION ALL
        SELECT event_id, changed_at, change_seq, op = 'D', team_id,
            event_start_time, event_end_time, latitude, longitude
        FROM staged_event_changes
    )
    WINDOW w AS (PARTITION BY event_id ORDER BY changed_at NULLS FIRST, change_seq)
    QUALIFY deleted <> lag(deleted, 1, TRUE) OVER w OR NOT deleted AND (
        team_id IS DISTINCT FROM lag(team_id) OVER w
        OR event_start_time IS DISTINCT FROM lag(event_start_time) OVER w
        OR event_end_time IS DISTINCT FROM lag(event_end_time) OVER w
        OR latitude IS DISTINCT FROM lag(latitude) OVER w
        OR longitude IS DISTINCT FROM lag(longitude) OVER w
    )
),
event_history AS (
    SELECT event_id, CAST(count(*) FILTER (NOT deleted) OVER w AS INTEGER) AS version_no, team_id,
        event_start_time, event_end_time, latitude, longitude, changed_at AS valid_from,
        lead(changed_at) OVER w AS valid_to, lead(changed_at) OVER w IS NULL AS is_current
    FROM event_turning_points
    WINDOW w AS (PARTITION BY event_id ORDER BY changed_at NULLS FIRST, change_seq)
    QUALIFY NOT deleted
),

-- The raw tables cell by cell.
raw_cells AS (
    SELECT 'teams' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM teams)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'memberships', * FROM (SELECT COLUMNS(*)::VARCHAR FROM memberships)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'team_events', * FROM (SELECT COLUMNS(*)::VARCHAR FROM team_events)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'event_rsvps', * FROM (SELECT COLUMNS(*)::VARCHAR FROM event_rsvps)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
raw_frequencies AS (
    SELECT table_name, column_name, column_type, cell, coalesce(n, 0) AS n
    FROM (
        SELECT 'teams' AS table_name, column_name, column_type FROM (DESCRIBE teams)
        UNION ALL
        SELECT 'memberships', column_name, column_type FROM (DESCRIBE memberships)
        UNION ALL
        SELECT 'team_events', column_name, column_type FROM (DESCRIBE team_events)
        UNION ALL
        SELECT 'event_rsvps', column_name, column_type FROM (DESCRIBE event_rsvps)
    )
    LEFT JOIN (SELECT *, count(*) AS n FROM raw_cells GROUP BY ALL) USING (table_name, column_name)
),

-- The uploaded CSV files, by column, line and cell.
upload_columns AS (
    SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_position
    FROM (SELECT file_name, string_split(header_text, ',') AS names FROM csv_files)
    WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, '/')
),
upload_lines AS (
    SELECT line_id, file_name, line_text,
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS fields,
        CASE
            WHEN NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+')
                THEN 'broken_quoting'
            WHEN len(fields) > len(string_split(header_text, ',')) THEN 'too_many_fields'
        END AS reason
    FROM csv_lines JOIN csv_files USING (file_name)
    WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, '/') AND line_text <> ''
),
upload_cells AS (
    SELECT line_id, file_name, column_name, nullif(
        CASE WHEN starts_with(fields[column_position], '"')
            THEN replace(fields[column_position][2:-2], '""', '"')
            ELSE fields[column_position]
        END, '') AS cell
    FROM upload_lines JOIN upload_columns USING (file_name)
    WHERE reason IS NULL
),
uploaded_rsvps AS (
    SELECT line_id, event_rsvp_id, event_id, membership_id,
        CASE WHEN regexp_full_match(status, '[+-]?\d+') THEN TRY_CAST(status AS INTEGER) END
            AS rsvp_status_code,
        read_time(responded_at) AS responded_time, CAST(responded_time AS DATE) AS responded_date
    FROM (
        SELECT line_id,
            max(cell) FILTER (column_name = 'event_rsvp_id') AS event_rsvp_id,
            max(cell) FILTER (column_name = 'event_id') AS event_id,
            max(cell) FILTER (column_name = 'membership_id') AS membership_id,
            max(cell) FILTER (column_name = 'rsvp_status') AS status,
            max(cell) FILTER (column_name = 'responded_at') AS responded_at
        FROM upload_cells
        WHERE file_name = 'event_rsvps.csv'
        GROUP BY line_id
    )
)
