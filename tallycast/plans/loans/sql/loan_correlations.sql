-- The absolute correlation of every ordered pair of double columns, over the rows that have both.
SELECT a.variable AS var1, b.variable AS var2,
    if(count(DISTINCT a.value + 0 * b.value) > 1 AND count(DISTINCT b.value + 0 * a.value) > 1,
        round(abs(corr(a.value, b.value)), 8), NULL) AS abs_corr
FROM loan_numbers AS a JOIN (SELECT DISTINCT * FROM loan_numbers) AS b USING (id_cliente, id_prestamo)
GROUP BY ALL
