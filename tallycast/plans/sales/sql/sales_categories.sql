-- One row per feature row and calendar column.
SELECT *
FROM (
    SELECT date, store_id, item_id, sales, month::VARCHAR AS month, wday::VARCHAR AS wday, weekday, event_name_1
    FROM sales_features
) UNPIVOT (category FOR variable IN (month, wday, weekday, event_name_1))
