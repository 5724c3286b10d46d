SELECT seq, kept.tenant, kept.order_id, kept.attempt, kept.order_status, kept.payment_status,
       kept.success, kept.error_prefix, first_run.error_prefix AS first_error_prefix
FROM reconciliations AS first_run
JOIN reconciliations AS kept USING (seq)
WHERE first_run.attempt = 1 AND kept.attempt = if(first_run.success, 1, 2)
