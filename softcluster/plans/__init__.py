"""Jobs over the point tables, each a function ``(spark, folder) -> DataFrame``.

``folder`` holds one Parquet file or directory per table (``point_lines``,
``datasets``, ``fit_runs``, ``initial_centers``, ``point_changes``,
``meter_readings``, and the catalog tables ``part``, ``lineitem``,
``embeddings``).  Reference SQL for a job, where the result can be stated in
SQL, lives in ``plans/sql/<job>.sql`` and is used by the tests.
"""
