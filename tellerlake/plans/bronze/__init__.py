"""Bronze layer: raw CSV ingestion with lineage columns and rescued data for values that do not match the schema."""
