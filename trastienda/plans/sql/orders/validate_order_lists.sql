SELECT list_id,
       count(*) AS line_count,
       count(request) AS request_count,
       count(request) FILTER (company_code IS NULL) AS unknown_tenant_count,
       count(*) FILTER (NOT regexp_full_match(request, '[0-9]{13}-[0-9]{2}')) AS malformed_count,
       request_count - count(DISTINCT request) AS repeated_count,
       unknown_tenant_count = 0 AS accepted
FROM trimmed_lines
LEFT JOIN tenant_settings ON tenant_settings.tenant = lower(trimmed_lines.tenant)
WHERE list_kind = 'orders'
GROUP BY list_id
