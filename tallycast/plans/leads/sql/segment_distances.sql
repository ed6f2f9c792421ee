-- The distance from every lead to the centre of every given segment.
SELECT id, point.segmento, centre.segmento AS centre, sqrt(sum((value - media) ^ 2 ORDER BY variable)) AS distance
FROM segment_points AS point LEFT JOIN segment_profile AS centre USING (variable)
WHERE variable <> 'compra'
GROUP BY ALL
