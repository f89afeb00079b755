"""Jobs that store layers and chain the operators: builds, refreshes, ingestion, training."""
