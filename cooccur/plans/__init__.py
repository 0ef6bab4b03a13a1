"""End-to-end jobs: table jobs taking ``(spark, base_dir)`` and command-line pipelines."""
