"""The daily pipeline: ingestion, staging, the voucher fact table, quality checks and the report."""
