"""Structured Streaming jobs that update tables incrementally as trips arrive.

Trips can arrive months late and some timestamps are off by years, so no job sets a watermark: one
bad timestamp would close every open window, and late rows would be dropped. Without a watermark,
Spark never evicts state. Jobs with unbounded state therefore keep it in Parquet tables partitioned
by month, and each micro-batch reads only the partitions it affects.
"""
