"""Tests for ``trastienda.directory``."""
