"""Jobs that build and maintain the lake's tables.

Each module defines jobs that write to a ``Lake``, and named queries that take
``(spark, data_dir)``. The queries run the jobs in a trial lake that reads the tables in
``data_dir`` without modifying them, and return the output.
"""
