"""Structured Streaming jobs.

Platforms restate data that is months old, so no job sets a watermark. Campaign and channel aggregates
are kept in Spark's state store, where each micro-batch accesses only the keys it contains. Results are
written to tables and committed atomically with the batch ID.
"""
