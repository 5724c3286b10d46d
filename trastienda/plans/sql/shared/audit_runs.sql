-- The findings of each run and suite, summed up.
SELECT run_id, bucket_name, suite,
       min(observed_at) AS started_at,
       count(*) AS total_tests,
       coalesce(list(test_id ORDER BY observation_id) FILTER (status = 'SUCCESS'), []) AS confirmed,
       count(*) FILTER (risk_level = 'CRITICAL') AS critical_count,
       count(*) FILTER (risk_level = 'HIGH') AS high_count,
       count(*) FILTER (risk_level = 'MEDIUM') AS medium_count,
       count(*) FILTER (risk_level = 'LOW') AS low_count,
       if(critical_count > 0, 'CRITICAL', if(high_count > 0, 'HIGH', 'MEDIUM')) AS overall_risk,
       arg_min(risk_level, list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], risk_level))
           FILTER (status = 'SUCCESS') AS confirmed_risk
FROM findings
GROUP BY run_id, bucket_name, suite
