"""DataFrame steps of the two jobs: ingest, labels, features, models and metrics."""
