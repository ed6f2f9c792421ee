-- Ranked frequency tables of the text columns that have gaps.
SELECT variable, value, count(*) AS n, count(*) / (SELECT count(*) FROM loans) AS share,
    row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, value NULLS LAST) AS place
FROM loans UNPIVOT INCLUDE NULLS (value FOR variable IN (descripcion, empleo, antiguedad_empleo))
GROUP BY variable, value
