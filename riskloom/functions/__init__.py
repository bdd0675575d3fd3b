"""Row-level rules as Spark SQL expressions.

All expressions are SQL strings that use only built-in functions. They can be passed to `selectExpr`,
`where` or `spark.sql`, and behave the same on batch and streaming DataFrames.
"""
