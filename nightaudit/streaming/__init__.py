"""Incremental versions of the jobs on Structured Streaming.

Each stream keeps its progress in a checkpoint folder beside its output, in the shared
output root, so a restarted run neither loses nor repeats input rows.  Append-only
results go through Spark's exactly-once file sink; results that change as rows arrive
are written per micro-batch as new versions that readers resolve to the newest one.
"""
