-- Per raw file and header field: its readable records, its nulls, and the narrowest type that fits all its values.
WITH patterns AS (
    SELECT *, body || separator AS line, '("(?:[^"]|"")*"|[^"' || separator || '][^' || separator || ']*|)' || separator AS field
    FROM (SELECT *, if(layout IN ('leads', 'sales_production'), ';', ',') AS separator FROM csv_records)
), split_records AS (
    SELECT *, if(regexp_full_match(line, '(?:' || field || ')+'),
                 [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all(line, field, 1)],
                 NULL) AS fields
    FROM patterns
), header_fields AS (
    SELECT layout, file_name, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS name
    FROM (
        FROM split_records WHERE record_no = 0
        QUALIFY row_number() OVER (PARTITION BY layout, file_name ORDER BY record_id) = 1
    )
), cells AS (
    SELECT h.layout, h.file_name, column_no, if(name = '', 'Unnamed: ' || (column_no - 1), name) AS variable, record_id,
           fields[column_no] AS text,
           CASE
               WHEN text IS NULL OR text IN (
                   '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
                   'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL
               WHEN regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL THEN 'bigint'
               WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(try_cast(text AS DOUBLE)) THEN 'double'
               ELSE 'string'
           END AS needed
    FROM header_fields AS h
    LEFT JOIN split_records AS r
        ON r.layout = h.layout AND r.file_name = h.file_name AND record_no > 0 AND len(fields) = width
)
SELECT layout, file_name, column_no, variable, count(record_id) AS n_rows, count(record_id) - count(needed) AS n_null,
       coalesce(max(needed), 'double') AS file_type,
       coalesce(max(max(needed)) OVER (PARTITION BY layout, variable), 'double') AS layout_type
FROM cells
GROUP BY layout, file_name, column_no, variable
