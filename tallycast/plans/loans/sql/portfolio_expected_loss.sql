-- The expected loss overall and by rating, purpose and client.
SELECT breakdown, coalesce(member, 'nan') AS member, count(*) AS n_loans, sum(principal) AS principal,
    sum(expected_loss) AS expected_loss, sum(expected_loss) / nullif(sum(principal), 0) AS loss_rate
FROM (
    SELECT 'all' AS "all", rating, finalidad, id_cliente::VARCHAR AS id_cliente, principal, expected_loss
    FROM risk_score JOIN loan_clean USING (id_cliente, id_prestamo, principal)
) UNPIVOT INCLUDE NULLS (member FOR breakdown IN ("all", rating, finalidad, id_cliente))
GROUP BY 1, 2
