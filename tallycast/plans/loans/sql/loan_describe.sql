-- Moments, extremes and exact quartiles of every double column.
SELECT variable, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value) AS maximum
FROM loan_numbers
GROUP BY variable
