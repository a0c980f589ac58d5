"""Jobs: each reads the tables under a directory, applies operators and returns a DataFrame.

Functions here take ``(spark, tables_dir)`` plus optional parameters, so a
scheduler or a notebook can run any job by name.
"""
