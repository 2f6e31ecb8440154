"""Batch jobs that load, publish, correct and maintain the fleet's tables.

In this and the other job packages, functions that take ``(spark, data_dir)`` are entry points that run a job on a
stored dataset. The functions defined above them implement the logic for arbitrary DataFrames. Jobs that write
tables also take a ``database``.
"""
