"""Column expressions shared by every job: scales, text rules, JSON helpers."""
