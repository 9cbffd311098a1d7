"""Named queries: functions that take a SparkSession and a directory containing all input tables.

Queries never modify the input directory. Those that run a write job do so in a sandbox under the
cluster's shared directory and return the output read back from it. Each module has a companion
``_sql`` module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
