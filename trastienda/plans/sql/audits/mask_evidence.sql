SELECT DISTINCT observation_id, CAST(entry_no AS INT) AS entry_no, entry.field_name,
       CASE WHEN entry.field_text IS NULL THEN NULL
            WHEN entry.field_name ILIKE '%password%' THEN '********'
            WHEN entry.field_name ILIKE '%token%'
                THEN if(len(entry.field_text) > 50, entry.field_text[:50] || '...', '********')
            WHEN entry.field_name = 'file_content' AND len(entry.field_text) > 100
                THEN entry.field_text[:100] || '...'
            ELSE entry.field_text END AS masked_text
FROM (
    SELECT observation_id, generate_subscripts(evidence, 1) AS entry_no, unnest(evidence) AS entry
    FROM audit_observations
)
WHERE entry IS NOT NULL
