"""Structured Streaming jobs: landing payloads, refreshing reports, verifying signups."""
