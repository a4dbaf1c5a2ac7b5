"""Structured Streaming jobs: feed ingestion, the live revenue fact, staging dedup and upsert, request counts.

Each job takes a streaming DataFrame and folders for its output and its
checkpoint. Progress lives in the checkpoint, and every micro-batch writes
into a folder named after its batch id (replacing whatever a failed attempt
of the same batch left there), so a restart neither loses nor repeats input.
"""
