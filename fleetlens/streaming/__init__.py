"""Structured Streaming jobs: sample ingestion and the stream twins of the
wait, counter, plan-profile and auto-growth reports."""
