"""Brute-force reference implementations of the jobs whose results can't be expressed in SQL.

Each function is named after its job, takes ``InputTables`` and yields the expected tuples. They
share no code with the library.
"""
