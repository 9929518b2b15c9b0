"""Readers for stored tables and event topics, as batches and as streams."""
