"""Tests for the corpus operators. All texts, URLs and insults are synthetic test data."""
