"""Tests for ``trastienda.functions``."""
