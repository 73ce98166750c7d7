"""Structured Streaming drains and continuous reports over topics."""
