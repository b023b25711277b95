"""Predefined queries over a folder of the shop's Parquet tables.

Each function takes a SparkSession and that folder and returns a DataFrame. Queries that write
tables also take an ``output`` folder, which defaults to a new one inside the shared folder.

Each module has a companion ``<module>_sql`` with equivalent queries in plain DuckDB SQL. The
tests validate every query against its reference SQL.
"""
