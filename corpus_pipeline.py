"""From raw documents to packed training sequences.

Each stage is written as Parquet and read again by the next one, so a lost executor never
repeats an earlier stage and every stage plans for the data that is left. The tables that a
stage writes for itself are removed when the next one begins; by then its result must be written."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cotrade.llm.language_id import language_stage
from cotrade.llm.mixing import mix_stage
from cotrade.llm.packing import pack_stage
from cotrade.llm.quality import quality_stage
from cotrade.llm.simhash import deduplicate_stage
from cotrade.sources.tables import cut_lineage, made, read_table, remove_folders

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Work folders of the latest stage.
_latest: list[str] = []


def tidy(stage: Stage) -> Stage:
    """The stage, after removing what the one before it wrote for itself."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        remove_folders(spark, _latest)
        earlier = set(made)
        result = stage(spark, docs, tables_dir)
        _latest[:] = [path for path in made if path not in earlier]
        return result

    return run_stage


#: Each function takes (spark, docs, tables_dir). All but the last return the columns of docs.
STAGES = [
    ("quality rules", tidy(quality_stage)),
    ("language identification", tidy(language_stage)),
    ("near-duplicate removal", tidy(deduplicate_stage)),
    ("mixing of sources", tidy(mix_stage)),
    ("packing", tidy(pack_stage)),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packing plan of the documents that all stages keep."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), spark, name.replace(" ", "-"))
    return docs
