-- The quotes of all valid applications.
SELECT * EXCLUDE (principal, is_valid) FROM quoted_applications WHERE is_valid
