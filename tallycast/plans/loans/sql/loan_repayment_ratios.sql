-- A summary of the repaid and recovered shares of the principal.
SELECT variable, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value) AS maximum
FROM (
    SELECT imp_amortizado / nullif(principal, 0) AS r_amortizado_principal,
        imp_recuperado / nullif(principal, 0) AS r_recuperado_principal
    FROM loan_clean
) UNPIVOT INCLUDE NULLS (value FOR variable IN (r_amortizado_principal, r_recuperado_principal))
GROUP BY variable
