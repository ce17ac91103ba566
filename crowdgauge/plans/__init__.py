"""Job definitions, with one package per domain.

In each package, `queries` runs end-to-end jobs on a data directory with default parameters, `steps`
exposes individual stages of those jobs, and `sql/` holds the DuckDB reference queries that tests
compare against. The other modules implement the logic and take DataFrames, paths and parameters.
"""
