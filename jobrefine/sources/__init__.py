"""Scans and sinks: stored tables, the landed raw layer, captured responses."""
