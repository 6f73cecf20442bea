"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes all available input and returns its table. A failed job is retried once from its
checkpoint, and any later call with the same ``output_dir`` also resumes from it, without losing or
duplicating rows. No job uses a watermark, because rows from the POS and loyalty systems can arrive
arbitrarily late.
"""
