"""Readers and writers: raw landings, the per-day snapshot store, run telemetry."""
