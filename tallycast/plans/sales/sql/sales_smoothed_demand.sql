-- Each day's sales, and the exponential smoothing at 0.3 of all known sales of its series up to it.
SELECT date, store_id, item_id, sales,
       list_reduce(list(sales::DOUBLE) FILTER (sales IS NOT NULL) OVER (PARTITION BY store_id, item_id ORDER BY date),
                   lambda level, units: 0.3e0 * units + (1 - 0.3e0) * level) AS sales_smoothed
FROM (SELECT DISTINCT date, store_id, item_id, sales FROM daily_sales)
