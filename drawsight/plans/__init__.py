"""Business logic, with one package per domain.

In each package, ``jobs`` contains the entry points that read and write tables, ``queries`` contains the
standard queries over a data directory, and ``duckdb_sql`` contains independent reference SQL for the tests.
The other modules contain DataFrame transformations.
"""
