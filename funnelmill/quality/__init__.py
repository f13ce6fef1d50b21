"""Source data quality and metric freshness checks."""
