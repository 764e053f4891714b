WITH days AS (
    SELECT CAST(unnest(generate_series(
        CAST(min(changed_at) AS DATE), CAST(max(changed_at) AS DATE), INTERVAL 1 DAY
    )) AS DATE) AS headcount_date
    FROM membership_changes
),
places AS (
    SELECT membership_id, NULL AS changed_at, NULL AS change_seq, min(group_id) AS team_id
    FROM memberships
    GROUP BY membership_id
    UNION ALL
    SELECT membership_id, changed_at, change_seq, CASE WHEN op <> 'D' THEN group_id END
    FROM membership_changes
),
standing AS (
    SELECT team_id, headcount_date
    FROM days JOIN places ON changed_at IS NULL OR CAST(changed_at AS DATE) <= headcount_date
    WHERE membership_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY headcount_date, membership_id ORDER BY changed_at DESC, change_seq DESC
    ) = 1
)
SELECT team_id, headcount_date, count(*) AS member_count
FROM standing
WHERE team_id IS NOT NULL
GROUP BY team_id, headcount_date
