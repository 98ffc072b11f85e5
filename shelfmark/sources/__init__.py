"""Readers and writers for tables, CSV exports and models on shared storage."""
