"""Batch jobs and reports over the insurer's exports.

Every job takes a SparkSession and the export directory, and returns a DataFrame. Each
``<topic>_sql`` module is a DuckDB SQL reference implementation of ``<topic>``; the tests compare
the results of the two.
"""
