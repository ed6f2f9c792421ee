-- The absolute correlation of every ordered pair of datamart variables.
SELECT a.variable AS var1, b.variable AS var2,
    if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), round(abs(corr(a.value, b.value)), 8), NULL)
        AS abs_corr
FROM lead_datamart AS a JOIN lead_datamart AS b USING (id)
GROUP BY ALL
