-- The number of strong correlations of each variable.
SELECT variable, count(*) AS n_pairs, count(*) FILTER (side = 'var1') AS n_as_var1
FROM lead_strong_correlations UNPIVOT (variable FOR side IN (var1, var2))
GROUP BY variable
