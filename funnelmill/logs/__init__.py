"""Operational logs: the run log (successful runs per day) and the system log (events with JSON details)."""
