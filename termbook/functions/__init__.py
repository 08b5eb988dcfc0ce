"""Column expressions for dates, monetary amounts, scope filters and text.

Operands are column names or SQL expressions. All expressions run in Spark's generated code and are
independent of the session time zone and the system locale.
"""
