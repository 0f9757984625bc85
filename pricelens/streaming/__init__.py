"""Structured Streaming jobs: incremental refresh and stateful price alerts."""
