"""Ready-made jobs. Each public job takes ``(spark, tables_dir)`` and returns a DataFrame;
the building blocks beneath them take DataFrames."""
