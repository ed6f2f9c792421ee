-- Each series' smoothed mean sales for every calendar category.
SELECT store_id, item_id, variable, category, n, series_mean,
    series_mean + (own_mean - series_mean) / (1 + exp(-(n - 100) / 10)) AS encoded
FROM (SELECT store_id, item_id, variable, category, count(*) AS n, avg(sales) AS own_mean FROM sales_categories GROUP BY ALL)
JOIN (SELECT store_id, item_id, avg(sales) AS series_mean FROM sales_features GROUP BY ALL) USING (store_id, item_id)
