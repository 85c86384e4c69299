"""Ready-made analytics jobs composed from the operators.

Each module holds DataFrame -> DataFrame functions for one data domain, job
functions taking ``(spark, data_dir)`` that scan the named tables of a data
folder and run them, and, where SQL can state the result, a DuckDB SQL constant
used by the tests as an independent check.
"""
