"""Jobs and reports, each a function that takes a Spark session and a source.

The source is a directory of Parquet tables or a `pubsync.Tables`. Jobs that write data take an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``. The ``sql``
directory contains equivalent plain SQL queries, and the tests check each job against its query.
"""
