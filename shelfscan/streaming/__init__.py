"""Streaming jobs over the crawl manifest and the capture stream."""
