"""End-to-end jobs: sources in, tables and models out."""
