-- Each loan once, under its smallest client id, with the highest income of that client.
SELECT *, max(ingresos) OVER (PARTITION BY id_cliente) AS client_max_income
FROM (SELECT min(id_cliente) AS id_cliente, * EXCLUDE (id_cliente) FROM finite_loans GROUP BY ALL)
