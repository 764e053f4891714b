WITH runs(run_no, last_batch) AS (VALUES (1, 14), (2, 2147483647)),
entries(model_name, id, team_id, event_id, member_id, nulls, op, changed_at, change_seq, batch_no) AS (
    SELECT 'stg_memberships', membership_id, group_id, NULL, NULL,
        [membership_id IS NULL, group_id IS NULL, role_title IS NULL, read_time(joined_at) IS NULL],
        op, changed_at, change_seq, batch_no
    FROM (FROM memberships UNION ALL BY NAME FROM membership_changes)
    UNION ALL
    SELECT 'stg_events', event_id, team_id, NULL, NULL,
        [event_id IS NULL, team_id IS NULL, read_time(event_start) IS NULL, latitude IS NULL,
            read_time(event_end) IS NULL, longitude IS NULL, read_time(created_at) IS NULL],
        op, changed_at, change_seq, batch_no
    FROM (FROM team_events UNION ALL BY NAME FROM event_changes)
    UNION ALL
    SELECT 'stg_event_rsvps', event_rsvp_id, NULL, event_id, membership_id,
        [event_rsvp_id IS NULL, event_id IS NULL, membership_id IS NULL,
            TRY_CAST(rsvp_status AS INTEGER) IS NULL, read_time(responded_at) IS NULL],
        op, changed_at, change_seq, batch_no
    FROM (FROM event_rsvps UNION ALL BY NAME FROM rsvp_changes)
    UNION ALL
    SELECT 'stg_teams', team_id, NULL, NULL, NULL,
        [team_id IS NULL, activity IS NULL, country_code IS NULL, created_time IS NULL],
        NULL, NULL, NULL, NULL
    FROM staged_teams
), standing AS (
    SELECT * FROM runs JOIN entries ON batch_no <= last_batch AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_no, model_name, id ORDER BY changed_at DESC, change_seq DESC) = 1
), shown AS (
    SELECT * FROM (SELECT * FROM runs, entries WHERE op IS NULL)
    ANTI JOIN standing USING (run_no, model_name, id)
    UNION ALL SELECT * FROM standing WHERE op <> 'D'
), ids AS (
    SELECT run_no, model_name, id, count(*) AS holders FROM shown WHERE id IS NOT NULL GROUP BY ALL
), links AS (
    SELECT run_no, model_name AS child, unnest([team_id, event_id, member_id]) AS id,
        unnest(['stg_teams', 'stg_events', 'stg_memberships']) AS model_name
    FROM shown
), tallies(run_no, model_name, row_count, null_values, repeated_ids, orphans) AS (
    SELECT run_no, unnest(['stg_teams', 'stg_memberships', 'stg_events', 'stg_event_rsvps']),
        0, 0, 0, 0
    FROM runs
    UNION ALL SELECT run_no, model_name, 1, list_sum(nulls::INTEGER[]), 0, 0 FROM shown
    UNION ALL SELECT run_no, model_name, 0, 0, 1, 0 FROM ids WHERE holders > 1
    UNION ALL SELECT run_no, child, 0, 0, 0, 1
    FROM links ANTI JOIN ids USING (run_no, model_name, id) WHERE id IS NOT NULL
)
SELECT run_no, model_name, sum(row_count)::BIGINT AS row_count,
    sum(null_values)::BIGINT AS null_values, sum(repeated_ids)::BIGINT AS repeated_ids,
    sum(orphans)::BIGINT AS orphans
FROM tallies GROUP BY ALL
