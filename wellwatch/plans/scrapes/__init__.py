"""Text snapshots scraped from targets: ingestion, export and target health."""
