"""Tests for ``trastienda.sinks``."""
