-- Actual and predicted conversion by segment and tier.
SELECT segmento, lead_category, count(*) AS n_leads, sum(bought)::BIGINT AS n_buyers,
    avg(bought) AS conversion, avg(scoring) AS mean_scoring
FROM lead_tiers
GROUP BY segmento, lead_category
