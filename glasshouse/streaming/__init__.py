"""Structured Streaming forms of the ingest jobs and of the continuously
maintained reports. Every job checkpoints its progress and state, and every
sink writes a micro-batch idempotently, so a restart or a re-delivered
batch neither loses nor repeats rows."""
