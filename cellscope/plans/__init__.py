"""End-to-end jobs: reports, loads of raw inputs, maintained tables, models."""
