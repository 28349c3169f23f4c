"""Named jobs over the subscriber tables, each a function of (spark, tables_dir)."""
