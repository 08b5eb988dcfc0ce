"""Renewal analytics: quotes, forecasts, historical outcomes and subscription chains."""
