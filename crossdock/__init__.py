"""Crossdock provides Spark jobs for migrating data from a legacy host to a new database.

It loads legacy text files and workbooks into typed tables, maps legacy codes to new ones,
exports history in slices and reconciles the two systems. The jobs are in ``crossdock.plans``
and ``crossdock.streaming``; ``python -m crossdock --help`` lists them.
"""

__version__ = "0.1.0"
