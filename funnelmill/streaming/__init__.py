"""Structured Streaming jobs that incrementally update tables as CRM rows arrive."""
