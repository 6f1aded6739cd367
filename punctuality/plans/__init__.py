"""Reports, audits, monthly breakdowns, ingest and the incremental refresh."""
