WITH lookback AS (SELECT max(responded_date) - 7 AS cut_off FROM staged_rsvps)
SELECT r.* FROM rollup_of(staged_rsvps) r, lookback
WHERE cut_off IS NOT NULL AND (responded_date IS NULL OR responded_date < cut_off)
UNION ALL
SELECT r.* FROM rollup_of(staged_changed_rsvps) r, lookback
WHERE cut_off IS NULL OR responded_date >= cut_off
