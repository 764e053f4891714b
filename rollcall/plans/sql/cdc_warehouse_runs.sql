WITH runs(run_no, last_batch) AS (VALUES (1, 7), (2, 14), (3, 21), (4, 2147483647)),
loaded(kind, id, ref, status) AS (
    SELECT 'member', membership_id, group_id, NULL FROM memberships
    UNION ALL SELECT 'event', event_id, team_id, NULL FROM team_events
    UNION ALL SELECT 'rsvp', event_rsvp_id, event_id, rsvp_status FROM event_rsvps
), logged(kind, id, ref, status, op, changed_at, change_seq, batch_no) AS (
    SELECT 'member', membership_id, group_id, NULL, op, changed_at, change_seq, batch_no
    FROM membership_changes
    UNION ALL SELECT 'event', event_id, team_id, NULL, op, changed_at, change_seq, batch_no
    FROM event_changes
    UNION ALL SELECT 'rsvp', event_rsvp_id, event_id, rsvp_status, op, changed_at, change_seq, batch_no
    FROM rsvp_changes
), standing AS (
    SELECT * FROM runs JOIN logged ON batch_no <= last_batch AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_no, kind, id ORDER BY changed_at DESC, change_seq DESC) = 1
), state AS (
    SELECT run_no, kind, id, ref, status FROM (SELECT * FROM runs, loaded)
    ANTI JOIN standing USING (run_no, kind, id)
    UNION ALL SELECT run_no, kind, id, ref, status FROM standing WHERE op <> 'D'
), owned AS (
    SELECT run_no, kind, id, min(ref) AS team_id FROM state
    WHERE kind <> 'rsvp' AND id IS NOT NULL AND ref IS NOT NULL GROUP BY ALL
), answers AS (
    SELECT run_no, 'event' AS kind, ref AS id, count(*) AS invited,
        count(*) FILTER (status = 1) AS accepted
    FROM state WHERE state.kind = 'rsvp' AND status IN (0, 1, 2) GROUP BY run_no, ref
)
SELECT run_no, team_id,
    count(*) FILTER (kind = 'member') AS member_count,
    count(*) FILTER (kind = 'event') AS event_count,
    CAST(coalesce(sum(invited), 0) AS BIGINT) AS invited,
    CAST(coalesce(sum(accepted), 0) AS BIGINT) AS accepted
FROM owned LEFT JOIN answers USING (run_no, kind, id)
GROUP BY run_no, team_id
