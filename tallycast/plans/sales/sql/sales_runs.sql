-- The days, numbered so that a run of zeros shares its number with the row before it.
SELECT *, count(*) FILTER (sales IS DISTINCT FROM 0) OVER w AS run, lead(date) OVER w IS NULL AS is_last
FROM sales_days
WINDOW w AS (PARTITION BY store_id, item_id ORDER BY date)
