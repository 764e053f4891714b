"""Tests for the rollcall library."""
