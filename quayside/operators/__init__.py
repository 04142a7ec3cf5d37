"""Batch jobs that load, convert, maintain and audit tables."""
