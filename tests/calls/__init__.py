"""Tests for ``trastienda.calls``."""
