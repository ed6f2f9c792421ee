-- Each scored lead's score at eight places, and whether it bought.
SELECT id, round(scoring, 8) AS scoring, (compra = 1)::INT AS bought
FROM lead_score JOIN contactable_leads USING (id)
