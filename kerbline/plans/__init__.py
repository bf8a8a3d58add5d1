"""Named queries over a data directory.

Each is a function of ``(spark, data_dir)`` that runs one analysis or job with its default parameters on the
directory's tables (see ``kerbline.sources.tables``). Jobs write to a new directory in the shared workspace.
"""
