"""Batch jobs.

Each module provides entry points that take DataFrames and folders, plus query functions that take
``(spark, data_dir)`` and run them on the standard tables in that folder. Each ``*_sql`` module
reimplements the corresponding module's queries in DuckDB SQL as a reference for the tests.
"""
