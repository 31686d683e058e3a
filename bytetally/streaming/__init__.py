"""Restartable streaming jobs that update tables incrementally.

Points may arrive days late and none may be dropped, so these streams have no watermark. State that would
grow unbounded as a result is kept in the output table instead of Spark's state store. Each micro-batch
either appends only its own changes or rewrites a few small date partitions.
"""
