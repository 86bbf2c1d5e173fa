"""Named jobs over a folder of stored tables.

Each job function takes (spark, tables_dir) and returns the job's result as a
lazy DataFrame, using the default parameters documented in its docstring.
Jobs that store data write into a fresh folder under the session's
spark.checkpoint.dir and return the stored table as read back.
"""
