"""Data quality checks for the source tables and for rows the reports drop or double-count."""
