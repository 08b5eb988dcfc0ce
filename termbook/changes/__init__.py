"""Batch processing of the agreement change feed: current state, history and reports."""
