-- The forecast input's calendar, encoded with each series' own history.
WITH asked AS (
    SELECT * FROM (
        SELECT date, store_id, item_id, month::VARCHAR AS month, wday::VARCHAR AS wday, weekday, event_name_1
        FROM cleaned_days WHERE source = 'input'
    ) UNPIVOT (category FOR variable IN (month, wday, weekday, event_name_1))
), answered AS (
    SELECT *, coalesce(encoded, series_mean) AS value
    FROM asked
    JOIN (SELECT DISTINCT store_id, item_id, series_mean FROM sales_target_encoding) USING (store_id, item_id)
    LEFT JOIN sales_target_encoding USING (store_id, item_id, series_mean, variable, category)
)
SELECT date, store_id, item_id,
    min(value) FILTER (variable = 'month') AS month_encoded,
    min(value) FILTER (variable = 'wday') AS wday_encoded,
    min(value) FILTER (variable = 'weekday') AS weekday_encoded,
    min(value) FILTER (variable = 'event_name_1') AS event_name_1_encoded,
    coalesce(
        list(variable || '_' || category ORDER BY list_position(['month', 'wday', 'weekday', 'event_name_1'], variable))
        FILTER (encoded IS NOT NULL), []) AS hot_levels
FROM answered
GROUP BY date, store_id, item_id
