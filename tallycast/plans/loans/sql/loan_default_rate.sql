-- The default rate and the mean exposure and loss targets.
SELECT count(*) AS n_loans, count(*) FILTER (target_pd = 1) AS n_defaults, 100 * avg(target_pd) AS default_pct,
    avg(target_ead) AS mean_ead, avg(target_lgd) AS mean_lgd
FROM loan_targets
