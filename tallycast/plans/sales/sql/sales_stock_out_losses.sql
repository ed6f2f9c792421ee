-- The days that each series spent in a stock-out, and what it would have sold on them.
SELECT day.store_id, day.item_id, count(start_date) AS days_out,
    avg(sales) FILTER (start_date IS NULL) AS usual_units, days_out * usual_units AS lost_units
FROM sales_days AS day
LEFT JOIN sales_stock_out_spells AS spell
    ON day.store_id = spell.store_id AND day.item_id = spell.item_id AND date BETWEEN start_date AND end_date
GROUP BY day.store_id, day.item_id
HAVING days_out > 0
