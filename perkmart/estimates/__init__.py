"""Sketches and samples with bounded size and known error, regardless of table size."""
