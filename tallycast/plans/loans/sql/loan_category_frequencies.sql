-- The share of every value of the categorical columns.
SELECT variable, coalesce(label, 'nan') AS value, count(*) / (SELECT count(*) FROM loans) AS frequency
FROM loans UNPIVOT INCLUDE NULLS (label FOR variable IN (
    antiguedad_empleo, ingresos_verificados, rating, vivienda, finalidad, num_cuotas, estado
))
GROUP BY 1, 2
