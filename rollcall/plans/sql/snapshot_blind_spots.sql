WITH due AS (
    SELECT valid_from, valid_to, unnest([1, 7]) AS interval_days,
        unnest([date_trunc('day', valid_from) + INTERVAL 1 DAY,
            date_trunc('week', valid_from) + INTERVAL 7 DAY]) AS snapshot_time
    FROM event_history
    WHERE valid_from IS NOT NULL
)
SELECT interval_days, CAST(snapshot_time AS DATE) AS snapshot_date, count(*) AS version_count,
    count(*) FILTER (valid_to < snapshot_time) AS missed_versions,
    avg(floor((epoch_us(snapshot_time) - epoch_us(valid_from)) / 1e6))
        FILTER (valid_to IS NULL OR valid_to >= snapshot_time) AS mean_lag_seconds
FROM due
GROUP BY interval_days, snapshot_date
