"""Jobs: one function of (spark, tables_folder) per job."""
