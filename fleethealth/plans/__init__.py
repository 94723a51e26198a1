"""Runnable jobs: ``job(spark, data_dir) -> DataFrame`` over a folder of fleet tables.

Each job reads the tables it needs with fixed schemas, runs the operators, writes the
tables or files its purpose calls for below the session's shared folder, and returns its
result as a DataFrame.
"""
