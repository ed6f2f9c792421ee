-- The mutual information of every variable with each series' sales, from ten equal-width bins.
WITH observations AS (
    SELECT store_id, item_id, variable, x, sales
    FROM sales_features UNPIVOT (x FOR variable IN (COLUMNS('^festive$|_(lag|min|mean|max)_')))
    UNION ALL
    SELECT store_id, item_id, variable || '_encoded', encoded, sales
    FROM sales_categories JOIN sales_target_encoding USING (store_id, item_id, variable, category)
    UNION ALL
    SELECT store_id, item_id, variable || '_' || known.category, (known.category = day.category)::DOUBLE, sales
    FROM sales_categories AS day JOIN sales_target_encoding AS known USING (store_id, item_id, variable)
), bounds AS (
    SELECT store_id, item_id, variable, count(*) AS n, min(x) AS x_low, max(x) - min(x) AS x_span,
        min(sales) AS y_low, max(sales) - min(sales) AS y_span
    FROM observations GROUP BY ALL
), cells AS (
    SELECT store_id, item_id, variable,
        if(x_span < 1e-9, 0, least(9, floor(10 * (x - x_low) / x_span + 1e-7))) AS x_bin,
        if(y_span < 1e-9, 0, least(9, floor(10 * (sales - y_low) / y_span + 1e-7))) AS y_bin,
        count(*) / min(n) AS p
    FROM observations JOIN bounds USING (store_id, item_id, variable) GROUP BY ALL
), shares AS (
    SELECT *, sum(p) OVER (PARTITION BY store_id, item_id, variable, x_bin) AS px,
        sum(p) OVER (PARTITION BY store_id, item_id, variable, y_bin) AS py
    FROM cells
)
SELECT store_id, item_id, variable, round(greatest(sum(p * ln(p / (px * py))), 0), 8) AS importance_mi
FROM shares
GROUP BY ALL
