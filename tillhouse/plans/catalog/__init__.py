"""Product catalog pipelines: export ingestion, upserts, data quality checks and gold tables."""
