"""Reports over the access log and its catalog tables.

Each report is a DataFrame transform plus a function of (spark, tables_dir)
that reads the tables it needs and returns the report. Where a report's result
can be stated in SQL, the module carries that SQL as a constant; the test
suite runs it in DuckDB over the same tables and compares.
"""
