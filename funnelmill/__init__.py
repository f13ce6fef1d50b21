"""Spark jobs that compute daily sales-funnel metrics from CRM tables."""
