"""Party identities, trade directions and owner-name classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cotrade.functions.text import col_, strip_ws, upper_key

# US transaction codes of each direction (buy: open-market purchase, award, conversion;
# sell: open-market sale, disposition to issuer, tax withholding).
US_BUY_CODES = ("P", "A", "C")
US_SELL_CODES = ("S", "D", "F")

# FI nature-of-transaction keywords, English and Swedish, matched as substrings in any case.
FI_BUY_WORDS = ("acquisition", "purchase", "förvärv", "köp")
FI_SELL_WORDS = ("sale", "disposal", "försälj", "avyttr")

# Words that mark a corporate owner, and dotted forms that do if a letter or digit follows.
CORPORATE_WORDS = ("inc", "corporation", "corp", "ltd", "plc", "ag", "nv", "gmbh", "holding", "holdings",
                   "group", "co", "lp", "llc", "llp")
DOTTED_FORMS = ("s.a.", "l.p.", "l.l.c.")


def us_party(buyer: str | Column = "buyer") -> Column:
    """US party key: buyer trimmed of Unicode whitespace and upper-cased; null is 'NAN'."""
    return F.coalesce(upper_key(buyer), F.lit("NAN"))


def us_code(code: str | Column = "transaction_code") -> Column:
    return upper_key(code)


def us_is_buy(code: str | Column = "transaction_code") -> Column:
    return F.coalesce(us_code(code).isin(*US_BUY_CODES), F.lit(False))


def us_is_sell(code: str | Column = "transaction_code") -> Column:
    return F.coalesce(us_code(code).isin(*US_SELL_CODES), F.lit(False))


def us_direction(code: str | Column = "transaction_code") -> Column:
    return (
        F.when(us_is_buy(code), F.lit("buy"))
        .when(us_is_sell(code), F.lit("sell"))
        .otherwise(F.lit("none"))
    )


def _any_word(words: tuple[str, ...]) -> str:
    return "(?iu)(" + "|".join(words) + ")"


def fi_is_buy(nature: str | Column = "nature") -> Column:
    return F.coalesce(col_(nature).rlike(_any_word(FI_BUY_WORDS)), F.lit(False))


def fi_is_sell(nature: str | Column = "nature") -> Column:
    return F.coalesce(col_(nature).rlike(_any_word(FI_SELL_WORDS)), F.lit(False))


def fi_party(pdmr: str | Column = "pdmr", associated: str | Column = "associated") -> Column:
    """FI party key: trimmed upper person (null as ''), plus ' / ' and the trimmed upper
    closely associated person when that text is non-empty before trimming."""
    person = F.upper(strip_ws(F.coalesce(col_(pdmr), F.lit(""))))
    assoc = col_(associated)
    return F.when(
        assoc.isNotNull() & (assoc != ""),
        F.concat(person, F.lit(" / "), upper_key(assoc)),
    ).otherwise(person)


def is_corporate_name(name: str | Column) -> Column:
    n = col_(name)
    words = F.split(F.lower(n), r"(?U)\W+")
    dotted = F.lit(False)
    for form in DOTTED_FORMS:
        after = F.concat(F.lit(" "), F.lower(n))
        dotted = dotted | after.rlike(r"(?U)\W" + form.replace(".", r"\.") + r"\w")
    long_name = F.size(F.split(strip_ws(n), r"(?U)\s+")) >= 3
    all_upper = (n == F.upper(n)) & (n != F.lower(n))
    return F.arrays_overlap(words, F.array(*map(F.lit, CORPORATE_WORDS))) | dotted | (long_name & all_upper)


def is_personal_name(name: str | Column) -> Column:
    """A capitalised plain word, perhaps an initial, then one or two more such words."""
    words = F.split(col_(name), r"(?U)\s+")
    has_initial = F.coalesce(F.get(words, F.lit(1)).rlike(r"^[A-Z]\.$"), F.lit(False))
    names = F.when(has_initial, F.concat(F.slice(words, 1, 1), F.slice(words, F.lit(3), F.size(words)))).otherwise(words)
    return F.size(names).between(2, 3) & F.forall(names, lambda w: w.rlike("^[A-Z][a-z]+$"))


def owner_class(name: str | Column) -> Column:
    """'corporate', 'individual' or 'neither' for an owner name as stored (null stays null)."""
    n = col_(name)
    return (
        F.when(n.isNull(), F.lit(None).cast("string"))
        .when(is_corporate_name(n), F.lit("corporate"))
        .when(is_personal_name(n), F.lit("individual"))
        .otherwise(F.lit("neither"))
    )
