"""End-to-end plans: enrichment, exports, metrics and the first-load merge."""
