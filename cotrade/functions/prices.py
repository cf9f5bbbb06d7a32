"""Price recovery from free-text footnotes and remarks."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from cotrade.functions.text import col_

# A number as written in filings: up to three digits, groups of three after commas, decimals.
AMOUNT = r"\d{1,3}(?:,\d{3})*(?:\.\d+)?"
# The same after words: spaces and one '$' may come before it.
SUM = rf" *\$? *{AMOUNT}"
# Where each rule finds its numbers, in order of preference.
RULES = {
    "range": f"from{SUM} *to{SUM}",
    "average": f"weighted average (?:purchase )?price of{SUM}",
    "first": AMOUNT,
}


def using(value: Column, result: Callable[[Column], Column]) -> Column:
    """result(value), with value worked out once however often the result uses it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def note_price(text: str | Column) -> Column:
    """Struct(price, price_min, price_max, rule) read from a note text.

    'range' gives min, max and their mean; 'average' and 'first' give the price only.
    No-break spaces count as spaces. No match (or null text) gives null. To take the struct apart,
    use inline or another column, or Spark works it out again for each field."""
    none = F.lit(None).cast("double")

    def read(rule: str, numbers: Column) -> Column:
        low, high = F.get(numbers, F.lit(0)), F.get(numbers, F.lit(1))
        price, ends = ((low + high) / 2.0, (low, high)) if rule == "range" else (low, (none, none))
        return F.when(low.isNotNull(), F.struct(price.alias("price"), ends[0].alias("price_min"), ends[1].alias("price_max"), F.lit(rule).alias("rule")))

    def numbers(text: Column, pattern: str) -> Column:
        # those of the one place that matches
        found = F.regexp_extract_all(F.regexp_substr(text, F.lit("(?i)" + pattern)), F.lit(AMOUNT), 0)
        return F.transform(found, lambda n: F.replace(n, F.lit(","), F.lit("")).cast("double"))

    clean = F.regexp_replace(F.translate(col_(text), "\u00a0", " "), r"\s+", " ")
    return using(clean, lambda t: F.coalesce(*[using(numbers(t, pattern), partial(read, rule)) for rule, pattern in RULES.items()]))
