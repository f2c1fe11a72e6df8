"""Stored tables, the crawl, and the sinks that write them."""
