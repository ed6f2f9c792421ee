-- The forecast for the first date on which any series has a complete history.
SELECT date, store_id, item_id, store_id || '_' || item_id AS productf, sales, prediction
FROM rule_forecasts
WHERE source = 'input' AND from_actuals
    AND date = (SELECT min(date) FROM days_with_history WHERE source = 'input' AND complete)
