"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries apply operators and jobs to the datasets and select the output columns. Those that write
use a new subdirectory of the session's shared directory, then read back and return the output.
Companion ``*_sql`` modules provide reference DuckDB SQL that tests compare the results against.
"""
