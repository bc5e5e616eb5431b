"""The jobs. Each module holds DataFrame-level functions and ``*_job(spark, data_dir)`` entry points."""
