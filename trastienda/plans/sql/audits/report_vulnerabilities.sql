SELECT run_id, bucket_name, started_at, total_tests, len(confirmed) AS vulnerabilities_found,
       critical_count, high_count, overall_risk, confirmed_risk,
       vulnerabilities_found > 0 AS bucket_compromised
FROM audit_runs
WHERE suite = 'VULN'
