"""Named jobs. Each public function takes ``(spark, data_dir)`` and returns a DataFrame."""
