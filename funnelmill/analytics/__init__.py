"""Funnel drill-down reports by lead, rep, account, period and status."""
