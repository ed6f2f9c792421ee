-- The kind, rows, nulls and distinct values of every loan column.
WITH cells AS (
    SELECT variable, if(cell.is_numeric AND cell.text = '-0.0', '0.0', cell.text) AS text, cell.is_numeric
    FROM (SELECT {'text': COLUMNS(*)::VARCHAR, 'is_numeric': typeof(COLUMNS(*)) <> 'VARCHAR'} FROM finite_loans)
    UNPIVOT (cell FOR variable IN (COLUMNS(*)))
)
SELECT variable,
    list_position((SELECT json_keys(to_json(loans)) FROM loans LIMIT 1), variable)::INT AS column_no,
    is_numeric, count(*) AS n_rows, count(*) - count(text) AS n_null, count(text) AS n_present,
    count(DISTINCT text) AS n_distinct
FROM cells
GROUP BY variable, is_numeric
