"""Named queries over a folder of input tables.

Each function takes a session and the folder holding the Parquet tables
``ssh_log``, ``linux_log``, ``hdfs_log`` and ``block_labels`` and returns
the query's result as a DataFrame, built from the library's operators and
jobs.  Where a query's result can be stated in SQL, DuckDB SQL that states
it sits beside the query as a constant named ``<QUERY>_SQL``; the tests
compare the two.
"""
