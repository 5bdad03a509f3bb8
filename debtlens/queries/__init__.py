"""Predefined queries that each take a SparkSession and the directory containing the tables.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL. The tests compare
their results.
"""
