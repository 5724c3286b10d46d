SELECT observation_id, run_id, bucket_name, test_id, risk_level, observed_at
FROM findings
WHERE status = 'SUCCESS' AND risk_level IN ('CRITICAL', 'HIGH')
  AND test_id IN ('FSA-003', 'FSA-004', 'FSA-005', 'VULN-003', 'VULN-004')
