"""Structured Streaming jobs: closed-window bucket metrics, streaming alerts and the streaming slice ETL."""
