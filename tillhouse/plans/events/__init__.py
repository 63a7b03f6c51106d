"""User event pipelines: topic ingestion, cleaning, compaction and enrichment."""
