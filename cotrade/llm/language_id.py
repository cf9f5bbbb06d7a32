"""Language identification by character n-gram models.

Each language has an interpolated Kneser-Ney model over letters. A text's language is the one
under whose model it has the lowest cross-entropy per symbol. A text is rejected if it is far
harder to predict than documents of that language are, or if the language leads the second
best by far less than it does for them. Both limits come from labelled documents that the
models have not learned from, of about the text's length: short texts vary more."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrade.llm.batches import add_column, byte_offsets, remainder, slices_by_bytes
from cotrade.llm.kneser_ney import ORDER, SYMBOLS, count_ngrams, fit_models, letter_classes, ngram_blocks, sums_between
from cotrade.sources.tables import cut_lineage, read_table

UNKNOWN = "und"
#: Texts that could as well be in another language.
MIN_SCORE = 0.6
#: One in so many labelled texts sets limits instead of teaching the models.
LIMIT_PART = 10
#: Texts needed to set a limit; with fewer, those of all lengths or of all languages do.
ENOUGH = 30
#: How far beyond the median a limit lies, in distances from there to the outer tenth.
BEYOND = 4.0
#: Texts of 2**11 symbols or more count as equally long.
LONGEST = 11


def name_with(shared: Broadcast, classes: np.ndarray):
    """A function giving each text's best language of those in `shared`, its bits, the second best's, the weight
    of all against the best and the text's symbols. Texts without a letter have no language."""
    kind = pa.struct({"lang": pa.string(), "bits": pa.float64(), "second": pa.float64(), "weight": pa.float64(), "length": pa.float64()})

    def name(texts: pa.Array) -> pa.Array:
        fitted = shared.value
        out = [pa.array([], kind)]
        for part in slices_by_bytes(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            data, offsets = byte_offsets(part.column("text"))
            bits, length = np.zeros((part.num_rows, len(fitted.groups))), np.zeros(part.num_rows)
            for codes, bounds in ngram_blocks(data, offsets, classes) if fitted.groups else ():
                # a gap after a gap says nothing
                told = (codes & SYMBOLS * SYMBOLS - 1) > 0
                bits += sums_between(fitted.bits(codes) * told[:, None], bounds)
                length += sums_between(told, bounds)
            known = [bool(fitted.groups) and t is not None and any(map(str.isalpha, t)) for t in part.column("text").to_pylist()]
            best = bits.argmin(axis=1) if fitted.groups else np.zeros(part.num_rows, np.int64)
            lowest = bits.min(axis=1, initial=np.inf, keepdims=True) if fitted.groups else np.zeros((part.num_rows, 1))
            second = np.partition(bits, 1, axis=1)[:, 1] if len(fitted.groups) > 1 else np.full(part.num_rows, np.nan)
            weight = np.exp2(np.maximum(-(bits - lowest) / ORDER, -1000)).sum(axis=1)
            names = [fitted.groups[b] if k else None for b, k in zip(best.tolist(), known)]
            out.append(pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(lowest[:, 0]), pa.array(second, from_pandas=True), pa.array(weight), pa.array(length)], fields=list(kind)))
        return pa.concat_arrays(out)

    return name


def nearer(a: Column, b: Column) -> Column:
    """What name_with finds under two sets of models, put together."""
    bits = F.least(a["bits"], b["bits"])
    weight = sum(x["weight"] * F.pow(F.lit(2.0), F.greatest((bits - x["bits"]) / ORDER, F.lit(-1000.0))) for x in (a, b))
    return F.struct(F.when(b["bits"] < a["bits"], b["lang"]).otherwise(a["lang"]).alias("lang"), bits.alias("bits"),
                    F.least(F.greatest(a["bits"], b["bits"]), a["second"], b["second"]).alias("second"), weight.alias("weight"), a["length"].alias("length"))


def identify(docs: DataFrame, learn: Column, text: str = "text", language: str = "lang", keep: list[str] | None = None) -> DataFrame:
    """Adds lang_pred, score, bits_per_symbol and rejected to every row, replacing columns of
    those names. Models and limits learn from the rows where `learn` holds and `language` is not null.

    score is the share of the chosen language if each of the text's n-grams counts for one
    symbol's worth of evidence. Null texts and texts without a letter are `und` with score 0
    and rejected, as is every text if there is nothing to learn from. `keep` names the
    columns to carry, by default all."""
    spark, classes = docs.sparkSession, letter_classes()
    print_of = F.xxhash64(F.col(text).cast("string"))
    labelled = F.coalesce(learn, F.lit(False)) & F.col(language).isNotNull()
    sets_limits = labelled & (F.pmod(print_of, F.lit(LIMIT_PART)) == 0)
    taught = docs.filter(labelled & ~sets_limits)
    named, found = docs, []
    for models in fit_models(count_ngrams(taught, F.col(language), F.col(text), classes), modified=False):
        found.append(f"_found{len(found)}")
        name = name_with(spark.sparkContext.broadcast(models), classes)
        named = add_column(named, found[-1], name, "struct<lang: string, bits: double, second: double, weight: double, length: double>", F.col(text).cast("string"))
    best = F.aggregate(F.array(*found[1:]), F.col(found[0]), nearer) if found[1:] else F.col(found[0])
    named = named.withColumn("_best", best)
    per_symbol = lambda bits: bits / F.greatest("_best.length", F.lit(1.0))
    made = {
        "lang_pred": F.coalesce("_best.lang", F.lit(UNKNOWN)), "score": F.when(F.col("_best.lang").isNull(), 0.0).otherwise(1 / F.greatest("_best.weight", F.lit(1.0))),
        "bits_per_symbol": per_symbol(F.col("_best.bits")), "_lead": per_symbol(F.col("_best.second") - F.col("_best.bits")), "_length": F.col("_best.length"),
    }
    carried = [c for c in keep or docs.columns if c not in (*made, "rejected")]
    right = sets_limits & (made["lang_pred"] == F.col(language).cast("string"))
    named = cut_lineage(named.select(*carried, *[c.alias(n) for n, c in made.items()], F.when(right, print_of).alias("_print")), spark, "languages")
    named = named.withColumn("_size", F.least(F.floor(F.log2(F.greatest("_length", F.lit(1)))), F.lit(LONGEST)))
    return with_limits(named).withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("score") < MIN_SCORE) | F.coalesce(
        (F.col("bits_per_symbol") > F.col("_most")) | (F.col("_lead") < F.col("_least")), F.lit(False))).drop("_lead", "_length", "_print", "_size", "_most", "_least")


def with_limits(named: DataFrame) -> DataFrame:
    """Adds the most bits per symbol (_most) and the least lead (_least) that a text may have,
    null without enough texts to tell. A text that is there many times counts once."""
    texts = named.filter("_print is not null").groupBy("lang_pred", "_size", "_print").agg(F.min("bits_per_symbol").alias("bits"), F.min("_lead").alias("lead"))
    bits, lead = F.percentile_approx("bits", [0.5, 0.9], 10000), F.percentile_approx("lead", [0.5, 0.1], 10000)
    limits = []
    for level, keys in enumerate((["lang_pred", "_size"], ["lang_pred"], [])):
        found = texts.groupBy(*keys).agg(F.count("*").alias("_n"), bits.alias("_b"), lead.alias("_l")).filter(F.col("_n") >= ENOUGH)
        beyond = [(F.col(q)[0] + BEYOND * (F.col(q)[1] - F.col(q)[0])).alias(x) for q, x in (("_b", "most"), ("_l", "least"))]
        found = found.select(*keys, F.struct(*beyond).alias(f"_limit{level}"))
        named = named.join(F.broadcast(found), keys, "left") if keys else named.join(F.broadcast(found), F.lit(True), "left")
        limits.append(f"_limit{level}")
    limit = F.coalesce(*limits)
    return named.withColumns({"_most": limit["most"], "_least": limit["least"]}).drop(*limits)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by models that learn from three quarters of the
    labelled documents; held_out marks the rest."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", remainder("doc_id", 4) == 2)
    found = identify(docs, ~F.col("held_out"), keep=["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def language_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: documents in no recognised language go."""
    return identify(docs, F.lit(True)).filter(~F.col("rejected")).select(docs.columns)
