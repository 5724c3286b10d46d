-- The reconciliation over all responses.
SELECT * EXCLUDE (attempt) FROM reconciliations WHERE attempt = 2
