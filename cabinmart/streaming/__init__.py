"""Structured Streaming jobs over the same tables and metric definitions as the batch jobs.

Late data is never dropped, so state cannot be bounded by a watermark. State is kept on disk in Spark's RocksDB
state store, where each micro-batch reads and writes only the keys it affects.
"""
