"""Recurring revenue: current position, movements over time and revenue recognition."""
