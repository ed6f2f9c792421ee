-- The segment means side by side.
SELECT *
FROM (SELECT variable, segmento, media FROM segment_profile)
PIVOT (first(media) FOR segmento IN (0 AS s0, 1 AS s1, 2 AS s2, 3 AS s3, 4 AS s4, 5 AS s5))
