"""Lazy base DataFrames shared across jobs. Catalyst prunes whatever a job does not use."""
