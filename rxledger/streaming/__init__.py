"""Structured Streaming loads of extract files arriving in an inbox."""
