"""Jobs composed from the operators: ingest, warehouse, marts, quality, reports, pipeline."""
