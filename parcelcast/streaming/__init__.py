"""Structured Streaming jobs: landing, incremental zones, running counts,
latest state per order and request scoring.

Every job checkpoints its progress, so a restart neither loses nor repeats
input.  Append outputs use Spark's file sink, whose commit log makes them
exactly-once; stateful results keep their state in the checkpointed state
store and emit an append-only changelog, which readers reduce.
"""
