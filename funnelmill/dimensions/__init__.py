"""Dimension tables that the fact tables join to."""
