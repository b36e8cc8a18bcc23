"""Incremental ingestion of bulk-export files as they arrive."""
