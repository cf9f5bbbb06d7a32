"""cotrade: Spark jobs that turn landed insider-trading disclosures into typed trade tables
and flag issuer-days on which several insiders traded at nearly the same price.

Layout:
    functions/  column expressions (parsing, normalisation, classification)
    sources/    readers of landed tables, payload decoders, document and page extractors, CSV sink
    operators/  table-level transformations (filters, dedupe, group statistics, flag joins, reports)
    plans/      end-to-end jobs taking (spark, tables_dir) and returning a DataFrame
    streaming/  incremental versions of the ingest and flagging jobs
"""

__version__ = "0.1.0"
