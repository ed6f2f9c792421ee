-- The leads that the segment table lists, with their tier. Equal scores share the lowest position.
SELECT id, bought, scoring, segmento, CASE
    WHEN rank() OVER (ORDER BY scoring) - 1 <= 7 * (count(*) OVER () - 1) // 10 THEN 'Cold'
    WHEN rank() OVER (ORDER BY scoring) - 1 <= 8 * (count(*) OVER () - 1) // 10 THEN 'Medium'
    ELSE 'Hot'
END AS lead_category
FROM lead_outcomes JOIN (SELECT DISTINCT * FROM lead_segments) USING (id)
