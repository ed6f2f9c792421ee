-- For how many of its latest rows each series has sold nothing.
SELECT store_id, item_id, max(date) AS last_date,
    least(coalesce(min(age) FILTER (sales IS DISTINCT FROM 0) - 1, count(*)), 15)::INT AS zero_days,
    CASE WHEN zero_days >= 15 THEN 15 WHEN zero_days >= 7 THEN 7 WHEN zero_days >= 3 THEN 3 ELSE 0 END AS alert
FROM (SELECT *, row_number() OVER (PARTITION BY store_id, item_id ORDER BY date DESC) AS age FROM sales_days)
GROUP BY store_id, item_id
