"""Tests for ``trastienda.orders``."""
