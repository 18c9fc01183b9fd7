"""Test data builders and reference implementations for validating the jobs."""
