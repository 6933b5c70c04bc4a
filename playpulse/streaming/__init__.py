"""Structured Streaming jobs: file ingestion of export shards and a live daily table."""
