"""Structured Streaming versions of the landing jobs.

Every query keeps its progress in a checkpoint folder, so a restarted query
resumes after the last committed micro-batch; micro-batch writes are
idempotent (partition overwrites keyed by file or batch), so a batch
replayed after a failure leaves the same files.
"""
