-- How many loan rows repeat another, with and without regard to their ids.
SELECT count(*) AS n_rows,
    n_rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM finite_loans)) AS repeats_exact,
    n_rows - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id_cliente) FROM finite_loans))
        AS repeats_without_client,
    n_rows - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id_cliente, id_prestamo) FROM finite_loans))
        AS repeats_without_ids
FROM loans
