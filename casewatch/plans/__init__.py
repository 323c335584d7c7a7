"""Batch jobs. Each takes a SparkSession and a source (a directory or `Tables`) and returns a DataFrame.

Jobs that write output take an `out` path, which defaults to a scratch directory kept for the application's lifetime.
`sql/` reimplements many of the jobs in DuckDB SQL, and the tests compare the results.
"""
