-- The classified observations, without the checks whose sign-in did not succeed.
WITH known AS (
    SELECT DISTINCT * EXCLUDE (evidence), split_part(test_id, '-', 1) AS suite,
           coalesce(http_status // 100 = 2, false) AS answered,
           test_id NOT IN ('FSA-001', 'VULN-001', 'VULN-002') AS is_dependent
    FROM audit_observations
    WHERE regexp_full_match(test_id, 'FSA-00[1-5]|VULN-00[1-4]')
), judged AS (
    SELECT *, CASE
        WHEN error_text IS NOT NULL THEN 'ERROR'
        WHEN is_dependent AND has_token IS NOT TRUE THEN 'SKIPPED'
        WHEN test_id = 'VULN-001' AND has_payload THEN 'SUCCESS'
        WHEN test_id IN ('FSA-001', 'FSA-002', 'VULN-002', 'VULN-004') AND answered AND has_payload
            THEN 'SUCCESS'
        WHEN test_id IN ('FSA-003', 'FSA-004', 'FSA-005', 'VULN-003') AND answered THEN 'SUCCESS'
        WHEN test_id = 'FSA-003' AND (fallback_status // 100 = 2 OR fallback_status = 404)
            THEN 'SUCCESS'
        ELSE 'FAILED' END AS status
    FROM known
)
SELECT observation_id, run_id, bucket_name, test_id, status,
       CASE WHEN status = 'ERROR' THEN NULL
            WHEN test_id = 'FSA-003' AND status = 'SUCCESS' AND NOT answered
                AND fallback_status = 404 THEN 'MEDIUM'
            WHEN test_id = 'FSA-004' AND status = 'FAILED' THEN 'MEDIUM'
            WHEN test_id = 'FSA-005' AND status = 'FAILED' THEN 'LOW'
            WHEN test_id IN ('FSA-001', 'FSA-003', 'VULN-001', 'VULN-002') THEN 'CRITICAL'
            WHEN test_id = 'FSA-002' THEN 'MEDIUM'
            ELSE 'HIGH' END AS risk_level,
       observed_at, suite
FROM judged
QUALIFY NOT is_dependent OR bool_or(test_id IN ('FSA-001', 'VULN-002') AND status = 'SUCCESS')
    OVER (PARTITION BY run_id, bucket_name, suite)
