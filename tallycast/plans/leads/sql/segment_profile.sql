-- The variable means of each given segment.
SELECT variable, segmento, count(*) AS n, avg(value) AS media
FROM segment_points
WHERE segmento IS NOT NULL
GROUP BY variable, segmento
