-- How often each outlying value occurs, with gaps counted as 0.
SELECT variable, value, count(*) AS n
FROM (
    SELECT variable, value
    FROM (SELECT variable, coalesce(value, 0) AS value FROM loan_numbers)
    WHERE variable IN ('ingresos', 'principal', 'imp_cuota', 'imp_recuperado', 'dti', 'porc_uso_revolving')
    WINDOW w AS (PARTITION BY variable)
    QUALIFY abs(value - avg(value) OVER w) > 4 * stddev_pop(value) OVER w AND min(value) OVER w < max(value) OVER w
)
GROUP BY variable, value
