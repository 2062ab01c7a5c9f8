"""Scans and sinks: catalogue tables, dated run tables and CSV deliveries."""
