"""The lake's jobs: ingestion, refinement and analyses."""
