"""Query entry points: each ``query(spark, source_dir, **options)`` returns a DataFrame.

``source_dir`` contains the source tables, and ``options`` are passed to ``millcast.workspace.Workspace``
(``output_root``, ``settings``, ``run_id``, ``clock``). A query backed by a persisted table writes the table
and reads it back. The ``*_sql`` modules provide equivalent DuckDB SQL, which the tests use as a
reference implementation.
"""
