-- The loans that the income cap removes.
SELECT id_cliente, id_prestamo, ingresos, coalesce(ingresos > 300000, false) AS over_cap, client_max_income
FROM distinct_loans
WHERE client_max_income > 300000
