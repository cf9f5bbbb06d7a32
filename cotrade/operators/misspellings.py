"""Insider names that are another name with a typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrade.operators.reports import name_key
from cotrade.sources.tables import cut_lineage

#: Words that meet in one of BANDS tables, where HASHES minimal hashes agree, are compared.
BANDS, HASHES = 16, 2
#: Shorter words, such as initials, must agree.
LEAST_LETTERS = 4


def similar_words(words: DataFrame) -> DataFrame:
    """(word, other): pairs of the distinct `word`s that differ by one letter added, left out or
    replaced, or by two such errors in words of eight letters or more.

    Words are cut into pairs of letters. Two words have the same smallest hash of these as often as
    they share letter pairs, so similar ones meet in some table and are compared there; of words with
    one error, about one pair in a hundred is missed."""
    padded = F.concat(F.lit("^"), F.col("word"), F.lit("$"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(padded) - 1), lambda i: F.substring(padded, i, F.lit(2)))
    least = lambda seed: F.array_min(F.transform("letters", lambda x: F.xxhash64(F.lit(seed), x)))
    bands = [F.struct(F.lit(b).alias("band"), F.xxhash64(*[least(b * HASHES + h) for h in range(HASHES)]).alias("hash")) for b in range(BANDS)]
    tables = words.filter(F.length("word") >= LEAST_LETTERS).withColumn("letters", pairs).select("word", F.inline(F.array(*bands)))
    tables = cut_lineage(tables, words.sparkSession, "letter_pairs")
    # compared wherever they meet, so that only similar pairs are gathered to drop repeated ones
    errors = F.when(F.least(F.length("word"), F.length("other")) >= 8, 2).otherwise(1)
    met = tables.join(tables.withColumnRenamed("word", "other"), ["band", "hash"]).filter("word < other")
    pairs = met.filter(F.levenshtein("word", "other", 2).between(1, errors)).select("word", "other").distinct()
    return pairs.select(F.inline(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))))


def misspelt_names(names: DataFrame, name: str = "name", ratio: int = 3) -> DataFrame:
    """(name, rows, likely_name, likely_rows): names that become another name if one of their words is
    corrected, where the other is at least `ratio` times as frequent; of several the most frequent.

    Word order, case, accents, punctuation and legal forms don't matter; each entity is shown by its most used
    spelling. Only single words are compared by letters. Names meet by equality, with a word replaced,
    so names that share long common parts are no burden."""
    spelt = names.filter(F.col(name).isNotNull()).groupBy(F.col(name).alias("name")).agg(F.count(F.lit(1)).alias("n"))
    known = spelt.groupBy(name_key(F.col("name")).alias("key")).agg(F.max_by("name", F.struct("n", "name")).alias("name"), F.sum("n").alias("rows"))
    known = cut_lineage(known, names.sparkSession, "names")
    each = known.select("key", "rows", F.posexplode(F.split("key", " ")).alias("at", "word"))
    # a word can only be corrected to one of a name that is frequent enough
    most = cut_lineage(each.groupBy("word").agg(F.max("rows").alias("most")), names.sparkSession, "words")
    similar = similar_words(most.select("word")).join(most.withColumnRenamed("word", "other"), "other")
    changed = each.join(similar, "word").filter(F.col("most") >= ratio * F.col("rows"))
    corrected = F.array_join(F.array_sort(F.transform(F.split("key", " "), lambda w, i: F.when(i == F.col("at"), F.col("other")).otherwise(w))), " ")
    # names meet by hashes, as there are many more corrected names than real ones; only those that meet are spelt out
    met = changed.select(F.xxhash64("key").alias("id"), "at", "other", F.xxhash64(corrected).alias("likely_id")).join(
        known.select(F.xxhash64("key").alias("likely_id")).distinct(), "likely_id", "left_semi")
    others = known.select(F.col("key").alias("likely"), F.struct(F.col("rows").alias("n"), F.col("name").alias("to")).alias("target"))
    found = known.withColumn("id", F.xxhash64("key")).join(met, "id").select("key", "name", "rows", corrected.alias("likely"))
    found = found.join(others, "likely").filter(F.col("target.n") >= ratio * F.col("rows"))
    return found.groupBy("key", "name", "rows").agg(F.max("target").alias("best")).select(
        "name", "rows", F.col("best.to").alias("likely_name"), F.col("best.n").alias("likely_rows"))
