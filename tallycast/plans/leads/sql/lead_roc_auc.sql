-- The AUC overall and by segment, from the rank sum of the buyers.
WITH cohorts AS (
    SELECT 'all' AS cohort, scoring, bought FROM lead_outcomes
    UNION ALL
    SELECT segmento::VARCHAR, scoring, bought
    FROM lead_outcomes JOIN (SELECT DISTINCT * FROM lead_segments WHERE segmento IS NOT NULL) USING (id)
), ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS middle_rank
    FROM cohorts WINDOW w AS (PARTITION BY cohort ORDER BY scoring)
)
SELECT cohort, count(*) AS n_leads, sum(bought)::BIGINT AS n_buyers,
    (sum(bought * middle_rank) - n_buyers * (n_buyers + 1) / 2) / nullif(n_buyers * (n_leads - n_buyers), 0) AS auc
FROM ranked
GROUP BY cohort
