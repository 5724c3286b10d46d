"""Tests for ``trastienda.sales``."""
