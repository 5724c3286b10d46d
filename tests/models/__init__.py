"""Tests for ``trastienda.models``."""
