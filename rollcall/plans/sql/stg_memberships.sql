SELECT *, CAST(joined_time AS DATE) AS joined_date FROM staged_memberships
