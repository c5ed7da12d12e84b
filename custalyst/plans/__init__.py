"""End-to-end jobs, each a function of ``(spark, data_dir)`` plus DataFrame-level building blocks."""
