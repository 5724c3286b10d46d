"""Recorded calls to the order, payment and user services, and health metrics for those services."""
