"""Readers and writers: telemetry tables, landed CSV lines, message topics,
progress events, search indexes and saved models."""
