-- The one-day-ahead error and bias for each event.
SELECT event_name_1, count(*) AS n, avg(sales) AS mean_sales, avg(abs(prediction - sales)) AS mae,
    avg(prediction - sales) AS bias
FROM rule_forecasts JOIN sales_clean USING (date, store_id, item_id, sales)
WHERE source = 'history' AND from_actuals
GROUP BY event_name_1
