-- The cleaned history.
SELECT * EXCLUDE (source) FROM cleaned_days WHERE source = 'history'
