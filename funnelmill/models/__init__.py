"""Scoring, segmentation and forecasting models trained on historical CRM data."""
