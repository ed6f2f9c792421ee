-- One row per lead and segment variable, the label included, with the lead's given segment if it has one.
SELECT id, segmento, variable, value
FROM lead_datamart LEFT JOIN (SELECT DISTINCT * FROM lead_segments) USING (id)
WHERE starts_with(variable, 'ocupacion_') OR variable IN (
    'compra', 'origen_Landing Page Submission', 'origen_Lead Add Form', 'ult_actividad_Chat Conversation',
    'ult_actividad_Email Opened', 'ult_actividad_SMS Sent', 'visitas_total_mms', 'tiempo_en_site_total_mms',
    'paginas_vistas_visita_mms', 'score_perfil_mms'
)
