-- The distinct loans with a value more than four standard deviations from its column's mean.
SELECT variable, id_cliente, id_prestamo, value,
    avg(value) OVER w - 4 * stddev_pop(value) OVER w AS lower_limit,
    avg(value) OVER w + 4 * stddev_pop(value) OVER w AS upper_limit
FROM (SELECT DISTINCT * FROM loan_numbers)
WHERE variable IN ('ingresos', 'principal', 'imp_cuota', 'imp_recuperado', 'dti', 'porc_uso_revolving')
WINDOW w AS (PARTITION BY variable)
QUALIFY value NOT BETWEEN lower_limit AND upper_limit AND min(value) OVER w < max(value) OVER w
