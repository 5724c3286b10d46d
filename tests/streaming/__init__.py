"""Tests for ``trastienda.streaming``."""
