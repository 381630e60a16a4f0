"""Built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write output use a new scratch directory; call the job in ``wardlens.plans`` to choose the
output path. Most modules have a companion ``*_sql`` module with equivalent DuckDB SQL for the tests.
"""
