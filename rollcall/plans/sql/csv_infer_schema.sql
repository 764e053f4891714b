WITH cells AS (
    SELECT file_name, column_name, line_id,
        CASE WHEN cell NOT IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
            THEN cell END AS cell
    FROM upload_columns LEFT JOIN upload_cells USING (file_name, column_name)
)
SELECT file_name, column_name,
    CASE
        WHEN count(line_id) = 0 THEN 'string'
        WHEN count(line_id) = count(TRY_CAST(cell AS BIGINT))
            FILTER (regexp_full_match(cell, '[+-]?\d+')) THEN 'bigint'
        WHEN count(cell) = count(cell)
            FILTER (regexp_full_match(cell, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count, count(line_id) - count(cell) AS missing_count
FROM cells
GROUP BY file_name, column_name
