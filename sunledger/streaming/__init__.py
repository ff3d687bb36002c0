"""Streaming jobs that incrementally update tables while a backtest is still running.

Reruns and revisions arrive weeks late and must not be dropped by a watermark, so state is kept in
the stored tables. Each micro-batch is merged into the affected slices with an idempotent,
order-independent operation. Combined with Spark's checkpointing, this ensures that a restart
neither loses nor duplicates data.
"""
