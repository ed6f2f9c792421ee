-- The error of the recursive forecast by past origin and step.
SELECT (4 - blocks_back)::INT AS fold, step, count(*) AS n, avg(abs(sales - prediction)) AS mae
FROM rule_forecasts
WHERE source = 'history' AND from_block_start AND blocks_back < 5 AND sales IS NOT NULL
GROUP BY ALL
