"""Whole jobs over a folder of stored tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Jobs that must write (quarantine tables, ledgers, topics, checkpoints) write
under a fresh folder inside ``spark.checkpoint.dir``.  Where plain SQL can
state a job's result, the module keeps it beside the job as a ``*_SQL``
constant, written for DuckDB over views named after the tables; the tests
compare the two.
"""
