"""Resumable change ingest: batch runs with per-scope cursors, and a file stream."""
