"""End-to-end pipelines: models, data quality checks, full builds and incremental refreshes."""
