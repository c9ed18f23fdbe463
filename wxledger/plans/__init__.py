"""Multi-step jobs that read, write and report: ingest, cleaning, analysis, export."""
