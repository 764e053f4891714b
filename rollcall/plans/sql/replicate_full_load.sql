SELECT table_name, column_name, CAST(sum(n) AS BIGINT) AS row_count,
    CAST(coalesce(sum(n) FILTER (cell IS NULL), 0) AS BIGINT) AS null_count,
    count(DISTINCT CASE WHEN column_type = 'DOUBLE' AND cell = '-0.0' THEN '0.0' ELSE cell END)
        AS distinct_count
FROM raw_frequencies
GROUP BY table_name, column_name
