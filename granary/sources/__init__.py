"""Readers: stored tables, delimited and plain text, export lines, topics, JDBC."""
