"""Jobs over a folder of log tables, each a function of (spark, tables_dir)."""
