WITH published AS rollup_of(staged_rsvps),
counts AS (
    SELECT 'stg_teams' AS relation_name, count(*) AS _rows, count(COLUMNS(*))
    FROM (SELECT team_id, activity, country_code, created_time FROM staged_teams)
    UNION ALL BY NAME
    SELECT 'stg_memberships' AS relation_name, count(*) AS _rows, count(COLUMNS(*))
    FROM (SELECT membership_id, team_id, role_title, joined_time,
        CAST(joined_time AS DATE) AS joined_date FROM staged_memberships)
    UNION ALL BY NAME
    SELECT 'stg_events' AS relation_name, count(*) AS _rows, count(COLUMNS(*))
    FROM (SELECT event_id, team_id, event_start_time, event_end_time, latitude, longitude,
        created_time FROM staged_events)
    UNION ALL BY NAME
    SELECT 'stg_event_rsvps' AS relation_name, count(*) AS _rows, count(COLUMNS(*))
    FROM (SELECT event_rsvp_id, event_id, membership_id, rsvp_status_code, responded_time,
        responded_date FROM staged_rsvps)
    UNION ALL BY NAME
    SELECT 'rbt_event_rsvps' AS relation_name, count(*) AS _rows, count(COLUMNS(*)) FROM published
), filled AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (relation_name, _rows)) INTO NAME column_name VALUE present
), totals AS (
    UNPIVOT (SELECT coalesce(sum(COLUMNS('_event_rsvps$')), 0) FROM published)
    ON COLUMNS(*) INTO NAME column_name VALUE total
)
SELECT unnest(if(relation_name = 'rbt_event_rsvps', ['sql', 'export'], ['sql'])) AS access,
    relation_name, column_name, _rows AS row_count, _rows - present AS null_count,
    CAST(total AS BIGINT) AS value_sum
FROM filled LEFT JOIN totals USING (column_name)
