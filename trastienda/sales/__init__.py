"""Extracts, key management, accounting and customer analytics for the encrypted sales views."""
