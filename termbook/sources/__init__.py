"""Readers for the sales database, its extracts and the manually maintained lookup."""
