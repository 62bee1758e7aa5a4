"""Ready-made jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder with one ``<table>.parquet`` per landed table.
Parameters that a user would pass (states, instants, search filters) are
keyword arguments with documented defaults.
"""
