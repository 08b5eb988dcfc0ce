"""Structured Streaming jobs that incrementally maintain stored tables.

Late rows must never be dropped, so watermarks cannot be used to evict state. The jobs therefore
keep no state on the executors and persist it in committed tables alongside their output.
"""
