"""Streaming maintenance of the current tables as deliveries arrive.

Each stream reads delivery files with Structured Streaming and applies
every micro-batch with ``foreachBatch`` to partitioned Parquet tables,
overwriting only the partitions the batch touches.  Every step recomputes
its partitions from the stored rows plus the batch, so replaying a batch
after a failure writes the same result; the checkpoint records which
batches are committed, so a restart neither skips nor repeats a delivery.
"""
