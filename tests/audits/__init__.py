"""Tests for ``trastienda.audits``."""
