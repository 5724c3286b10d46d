"""Online orders and their payments: reconciliation, history and cross-checks."""
