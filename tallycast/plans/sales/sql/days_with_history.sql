-- Every cleaned day with the units and prices of the rows before it, latest first.
SELECT *,
    list_reverse(list(sales) OVER (w ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)) AS units,
    list_reverse(list(sell_price) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)) AS prices,
    coalesce(list_count(units) = 15 AND list_count(prices) = 7 AND sell_price IS NOT NULL, false) AS complete
FROM cleaned_days
WINDOW w AS (PARTITION BY source, store_id, item_id ORDER BY date)
