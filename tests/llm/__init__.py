"""Tests for the corpus operators. All texts, names and addresses in them are synthetic."""
