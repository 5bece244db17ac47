"""Batch jobs for a data migration.

Every job is a function ``job(spark, source, output=None, **options)``. It reads tables from
``source``, writes files and tables under ``output``, and returns its result as a DataFrame.
"""
