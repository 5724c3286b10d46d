-- The order requests of known tenants.
SELECT seq, list_id, tenant_settings.tenant, company_code, request AS order_id, received_at
FROM trimmed_lines
JOIN tenant_settings ON tenant_settings.tenant = lower(trimmed_lines.tenant)
WHERE list_kind = 'orders' AND request IS NOT NULL
