-- The strongly correlated pairs, strongest first.
SELECT *, row_number() OVER (ORDER BY abs_corr DESC, var1, var2)::INT AS place
FROM lead_correlations
WHERE var1 < var2 AND abs_corr > 0.3 AND abs_corr < 1
