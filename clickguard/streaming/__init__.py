"""Structured Streaming forms of the pipeline.

Every query checkpoints its progress, and every sink is exactly-once: file
sinks commit through their metadata log, and ``foreachBatch`` sinks write each
micro-batch to its own folder, replaced if the batch is replayed after a failure.
"""
