"""Whole queries over a table folder.  Each takes ``(spark, folder)`` and returns a DataFrame.

Beside a query whose result SQL can state exactly sits its reference SQL (a
DuckDB query over the same tables registered as views under their names);
the tests compare the two.
"""
