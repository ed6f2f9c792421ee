-- Every day's current price and sales, with the restatement that set them.
SELECT date, store_id, item_id, sell_price, sales, restatement_id FROM merged_history
