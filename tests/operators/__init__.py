"""Tests for ``trastienda.operators``."""
