"""Shared test data, assertions and brute-force reference implementations of the jobs."""
