-- The history after all corrections, with the origin of each row.
SELECT * EXCLUDE (restatement_id, was_reported),
    CASE WHEN restatement_id IS NULL THEN 'kept' WHEN was_reported THEN 'updated' ELSE 'inserted' END AS origin
FROM merged_history
