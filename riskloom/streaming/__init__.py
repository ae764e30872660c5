"""Structured Streaming versions of the jobs.

Facts arrive as Parquet files in a landing folder. Running totals live in the
checkpointed state store; every sink is written per micro-batch under the
batch id; a batch replayed after a restart finds its committed output and
skips it, so nothing is counted twice or lost.
"""
