"""Readers and writers: Raw schemas, seeds, JDBC extracts, versioned tables."""
