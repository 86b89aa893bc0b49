"""Predefined queries: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write data use a temporary warehouse, so their input is never modified.
"""
