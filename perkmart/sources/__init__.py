"""Readers and writers for raw tables, CSV deliveries, stored tables and CSV reports."""
