-- The mean recovered amount for each loan status.
SELECT estado, count(*) AS n, avg(imp_recuperado) AS mean_recovered
FROM loan_clean
WHERE estado IS NOT NULL
GROUP BY estado
