"""Tests for ``trastienda.sources``."""
