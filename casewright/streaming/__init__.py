"""Structured Streaming jobs that incrementally update warehouse tables.

Rows can arrive weeks late and none may be dropped, so watermarks cannot be used to evict state.
To avoid an unbounded state store, state is kept in the warehouse tables, where each micro-batch
reads and rewrites only the affected partitions.
"""
