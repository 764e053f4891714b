WITH RECURSIVE cells AS (
    SELECT TRY_CAST(floor(latitude * 16) AS INTEGER) AS cell_row,
        TRY_CAST(floor(longitude * 16) AS INTEGER) AS cell_col,
        count(DISTINCT event_id) AS num_events
    FROM team_events
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    GROUP BY cell_row, cell_col
    HAVING num_events >= 2
),
reach(cell_row, cell_col, to_row, to_col) AS (
    SELECT cell_row, cell_col, cell_row, cell_col FROM cells
    UNION
    SELECT r.cell_row, r.cell_col, c.cell_row, c.cell_col
    FROM reach r JOIN cells c
        ON c.cell_row BETWEEN to_row - 1 AND to_row + 1
        AND c.cell_col BETWEEN to_col - 1 AND to_col + 1
)
SELECT r.cell_row, r.cell_col, own.num_events,
    first(to_row ORDER BY to_row, to_col) AS region_row,
    first(to_col ORDER BY to_row, to_col) AS region_col, count(*) AS region_cells,
    CAST(sum(other.num_events) AS BIGINT) AS region_events
FROM reach r
JOIN cells own ON own.cell_row = r.cell_row AND own.cell_col = r.cell_col
JOIN cells other ON other.cell_row = to_row AND other.cell_col = to_col
GROUP BY r.cell_row, r.cell_col, own.num_events
