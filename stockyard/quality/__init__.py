"""Distributed schema constraint checks for raw inserts and typed tables."""
