-- The stored scorecards against the outcomes of the whole book.
WITH compared AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS middle_rank
    FROM risk_score JOIN loan_targets USING (id_cliente, id_prestamo)
    WINDOW w AS (ORDER BY round(pd, 8))
), errors AS (
    SELECT 'ead' AS model, target_ead AS target, abs(target_ead - ead) AS miss FROM compared
    UNION ALL
    SELECT 'lgd', target_lgd, abs(target_lgd - lgd) FROM compared
)
SELECT 'pd_auc' AS metric, count(*) AS n,
    (sum(target_pd * middle_rank) - sum(target_pd) * (sum(target_pd) + 1) / 2)
        / nullif(sum(target_pd) * sum(1 - target_pd), 0) AS value
FROM compared
UNION ALL
SELECT model || '_mae', count(miss), avg(miss) FROM errors GROUP BY model
UNION ALL
SELECT model || '_mape', count(miss), avg(miss / greatest(abs(target), pow(2, -52))) FROM errors GROUP BY model
