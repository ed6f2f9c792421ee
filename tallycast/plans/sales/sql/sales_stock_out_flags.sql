-- The days that complete 3, 7 or 15 rows without a sale.
SELECT date, store_id, item_id,
    (zeros >= 3)::INT AS stock_out_3, (zeros >= 7)::INT AS stock_out_7, (zeros >= 15)::INT AS stock_out_15
FROM (
    SELECT *, count(*) FILTER (sales = 0) OVER (PARTITION BY store_id, item_id, run ORDER BY date) AS zeros
    FROM sales_runs
)
