-- The one-day-ahead error overall and by store, item and date.
SELECT breakdown, member, count(*) AS n, avg(miss) AS mae
FROM (
    SELECT 'all' AS "all", store_id AS store, item_id AS item, date::VARCHAR AS date, abs(sales - prediction) AS miss
    FROM rule_forecasts WHERE source = 'history' AND from_actuals AND sales IS NOT NULL
) UNPIVOT (member FOR breakdown IN ("all", store, item, date))
GROUP BY breakdown, member
