"""Table descriptions, partition declarations and DDL operations."""
