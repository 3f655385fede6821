"""Structured Streaming jobs that keep stock, totals and audit trails up to date."""
