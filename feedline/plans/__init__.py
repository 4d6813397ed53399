"""End-to-end jobs built from the operators.

Each job comes in two forms: a streaming or batch job that takes endpoints
(topics, folders, keyed tables) and returns a ``StreamingQuery`` or writes its
output, and a table-level function ``name(spark, tables_dir)`` that runs the job
over the recorded tables in ``tables_dir`` and returns the result as a batch
DataFrame.  Table-level runs place their output and checkpoints in a fresh
folder under the session's ``spark.checkpoint.dir``.
"""
