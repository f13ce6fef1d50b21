"""CRM ingestion: validate raw JSON exports, merge them into the mirror and copy remote sources."""
