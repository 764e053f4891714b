SELECT * FROM memberships ANTI JOIN membership_changes USING (membership_id)
UNION ALL
SELECT membership_id, group_id, role_title, joined_at
FROM membership_changes
WHERE membership_id IS NOT NULL
QUALIFY op <> 'D'
    AND row_number() OVER (PARTITION BY membership_id ORDER BY changed_at DESC, change_seq DESC) = 1
