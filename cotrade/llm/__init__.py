"""Preparation of training text: quality, language and toxicity models, near-duplicate
detection, token counting, packing, mixing, token files and vector search.

Each module holds one operator over DataFrames and, below it, the job that applies it to
the tables of a folder. The jobs take (spark, tables_dir)."""
