WITH turning_points AS (
    SELECT * FROM (SELECT DISTINCT *, op = 'D' AS deleted FROM membership_changes)
    WHERE membership_id IS NOT NULL
    WINDOW w AS (PARTITION BY membership_id ORDER BY changed_at, change_seq)
    QUALIFY deleted <> lag(deleted, 1, TRUE) OVER w OR NOT deleted AND (
        group_id IS DISTINCT FROM lag(group_id) OVER w
        OR role_title IS DISTINCT FROM lag(role_title) OVER w
    )
)
SELECT membership_id, CAST(count(*) FILTER (NOT deleted) OVER w AS INTEGER) AS version_no,
    group_id AS team_id, role_title, changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
    lead(changed_at) OVER w IS NULL AS is_current
FROM turning_points
WINDOW w AS (PARTITION BY membership_id ORDER BY changed_at, change_seq)
QUALIFY NOT deleted
