"""Structured Streaming jobs that keep stored tables up to date as extracts land.

These jobs accept arbitrarily late data, so a watermark cannot bound their state. State is therefore kept in tables,
which grow on shared storage rather than on executors. State, results and progress are committed atomically after every
micro-batch.
"""
