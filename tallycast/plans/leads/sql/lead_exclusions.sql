-- The leads that are never scored, and why.
SELECT id, reason, if(reason = 'duplicate', first_id, NULL) AS duplicate_of
FROM lead_verdicts
WHERE reason IS NOT NULL
