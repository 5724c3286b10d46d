"""Tests for the built-in queries against the sample tables."""
