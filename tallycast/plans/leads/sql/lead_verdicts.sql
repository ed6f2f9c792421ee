-- Every distinct lead, with the smallest id of its form and the reason, if any, for leaving it out.
SELECT *, CASE
    WHEN first_id < id THEN 'duplicate'
    WHEN no_enviar_email = 'Yes' THEN 'no_email'
    WHEN no_llamar = 'Yes' THEN 'no_call'
    WHEN ult_actividad = 'Email Bounced' THEN 'bounced'
END AS reason
FROM (
    SELECT *, min(id) OVER (PARTITION BY row(*COLUMNS(* EXCLUDE (id)))) AS first_id
    FROM (SELECT DISTINCT * FROM finite_leads)
)
