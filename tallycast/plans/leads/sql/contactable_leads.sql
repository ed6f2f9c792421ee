-- The leads that are neither duplicates nor unwilling.
SELECT * EXCLUDE (first_id, reason) FROM lead_verdicts WHERE reason IS NULL
