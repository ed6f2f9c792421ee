-- The production table with the forecast written in and its eight earliest dates dropped.
SELECT date, store_id, item_id, event_name_1, coalesce(prediction, sales) AS sales, prediction IS NOT NULL AS is_forecast
FROM (SELECT DISTINCT * FROM forecast_input) LEFT JOIN forecast_recursive USING (date, store_id, item_id)
QUALIFY dense_rank() OVER (ORDER BY date) > 8
