"""Predefined queries over a data directory. Every public function takes ``(spark, data_dir)``.

A data directory is a snapshot of the inputs (see ``meterhouse.sources.datasets``). Queries never
modify it. Those that write tables, models or checkpoints use scratch storage and read their results
back from it. ``sql/`` contains the equivalent SQL for each query, where expressible.
"""
