SELECT run_id, bucket_name, started_at, total_tests, len(confirmed) AS access_found,
       critical_count, high_count, medium_count, low_count, overall_risk, confirmed_risk,
       access_found > 0 AS storage_compromised,
       coalesce(array_to_string(list_transform(confirmed, lambda test: [
           'AUTHENTICATION_TEST', 'METADATA_ACCESS_TEST', 'READ_PERMISSION_TEST',
           'WRITE_PERMISSION_TEST', 'LIST_PERMISSION_TEST'][CAST(test[-1] AS INT)]), ','), '')
           AS permissions_found
FROM audit_runs
WHERE suite = 'FSA'
