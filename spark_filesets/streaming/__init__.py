"""Streaming jobs that process notifications, report rows and uploads as they arrive.

Results are independent of batching, arrival order, duplicate rows and restarts. Per-key state is kept in Spark's
state store, and each micro-batch appends only the rows it changed.
"""
