"""End-to-end pipelines across the layers: backfill, daily incremental load and restatement."""
