"""Jobs over a folder of tables: each function takes ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet table per name (``taxi_trips.parquet``,
``taxi_trips_legacy.parquet``, ``trip_manifest.parquet`` and so on); the
functions read them, run one report or job and return a DataFrame.
"""
