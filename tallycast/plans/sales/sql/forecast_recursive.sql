-- The forecast for the input's eight latest dates.
SELECT date, store_id, item_id, step, prediction
FROM rule_forecasts
WHERE source = 'input' AND from_block_start AND blocks_back = 0
