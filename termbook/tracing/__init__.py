"""Run each report stage in isolation over full tables to debug a value or a missing row.

These jobs reuse the reports' filters, joins and formulas, and return inputs alongside results.
"""
