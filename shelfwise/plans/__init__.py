"""End-to-end jobs taking ``(spark, data_dir)``: landing tables in, results out."""
