-- The quote for every application.
SELECT * EXCLUDE (submitted_at, principal) FROM quoted_applications
