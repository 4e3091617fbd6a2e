"""Structured Streaming versions of the tables that must stay current."""
