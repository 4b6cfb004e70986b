"""Readers for the daily CSV rows, the telemetry topic and the result topics."""
