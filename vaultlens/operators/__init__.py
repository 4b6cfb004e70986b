"""Reusable DataFrame operators: moments, top-k, quantiles, lateness, metrics."""
