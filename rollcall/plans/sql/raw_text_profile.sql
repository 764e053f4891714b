SELECT table_name, column_name, CAST(sum(n) AS BIGINT) AS row_count,
    CAST(coalesce(sum(n) FILTER (cell IS NULL), 0) AS BIGINT) AS null_count,
    CAST(coalesce(sum(n) FILTER (cell = ''), 0) AS BIGINT) AS empty_count,
    CAST(coalesce(sum(n) FILTER (cell LIKE ' %' OR cell LIKE '% '), 0) AS BIGINT) AS padded_count,
    count(cell) AS distinct_count, CAST(max(length(cell)) AS INTEGER) AS max_chars,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM raw_frequencies
WHERE column_type = 'VARCHAR'
GROUP BY table_name, column_name
