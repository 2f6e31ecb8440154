"""Structured Streaming jobs that incrementally update warehouse tables.

Readings can arrive weeks late, and most of these jobs must not drop any. A watermark cannot guarantee that, and
streaming state grows unbounded without one. These jobs therefore keep their state in date-partitioned tables,
and each micro-batch reads only the affected partitions. Every batch handler is idempotent, so restarting from
a checkpoint neither loses nor duplicates data.
"""
