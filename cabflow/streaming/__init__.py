"""Incremental jobs on Structured Streaming: file ingestion, running vendor counts, the
bronze/silver/gold multi-hop layers and the rule-checked quality flow.

Every query has its own checkpoint, so a restart resumes exactly where the last committed
batch ended; sinks are either Spark's exactly-once file sink or idempotent per-batch
overwrites keyed by batch id.
"""
