"""Readers of raw inputs: the feed catalog, fetched payloads, crawled pages, stored tables."""
