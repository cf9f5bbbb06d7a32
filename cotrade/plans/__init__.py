"""End-to-end jobs. Functions named after a job take (spark, tables_dir, **params), read the
landed tables from tables_dir and return a lazy DataFrame; the DataFrame-level building
blocks they compose live in cotrade.operators and cotrade.sources."""
