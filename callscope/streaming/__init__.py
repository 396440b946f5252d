"""Structured Streaming jobs over delivered call files.

Deliveries land as Parquet files in a folder.  Each job reads that folder
with the declared schema, keeps its progress in a checkpoint folder, and
writes through an exactly-once sink, so a stopped job restarted on the same
checkpoint neither loses nor repeats rows.
"""
