-- Predicted and actual defaults and losses by decile of the probability of default.
WITH placed AS (
    SELECT *, rank() OVER (ORDER BY pd) - 1 AS position, count(*) OVER () - 1 AS last_position
    FROM risk_score JOIN loan_targets USING (id_cliente, id_prestamo)
)
SELECT list_min([tenth FOR tenth IN range(1, 11) IF position <= tenth * last_position // 10])::INT AS band,
    count(*) AS n_loans, avg(pd) AS mean_pd, avg(target_pd) AS default_rate, sum(expected_loss) AS expected_loss,
    coalesce(sum(round_even(target_pd * principal * target_ead * target_lgd * 100, 0) / 100), 0) AS actual_loss
FROM placed
GROUP BY band
