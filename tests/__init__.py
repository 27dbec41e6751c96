"""Tests for the dialhouse library."""
