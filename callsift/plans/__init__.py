"""End-to-end batch plans: ingest, label, enrich, write the three tables."""
