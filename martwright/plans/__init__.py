"""Jobs and reports, with one package per domain.

Each package's modules operate on DataFrames and paths supplied by the caller. ``queries`` runs them on a
folder of Parquet tables, and ``duckdb_sql`` provides equivalent reference SQL for the tests.
"""
