"""Helpers for building Spark SQL expression strings.

Every ``Column`` operation costs about a dozen JVM calls, which adds up to seconds for a plan as large as the
cleaning pipeline's. A SQL string costs three calls regardless of its length and yields the same optimised plan.
"""
