"""Text, number and date parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware whitespace, matching what str.strip() removes for ordinary text.
_EDGE_WS = r"(?U)^\s+|\s+$"
# A plain signed decimal number with optional exponent, as float() accepts it (no nan/inf).
_PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (no-break space included)."""
    return F.regexp_replace(col_(c), _EDGE_WS, "")


def blank_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(c != "", c)


def plain_decimal(c: str | Column) -> Column:
    """Trimmed text that is wholly a decimal number, as a double; anything else is null."""
    t = strip_ws(c)
    return F.when(t.rlike(_PLAIN_DECIMAL), t.cast("double"))


def leading_iso_date(c: str | Column) -> Column:
    """The leading yyyy-MM-dd of the trimmed text when it is a valid date, else null.

    '2025-08-12-05:00' gives 2025-08-12; '2025-8-1' and '12/08/2025' give null."""
    t = strip_ws(c)
    return F.when(
        t.rlike(r"^\d{4}-\d{2}-\d{2}"),
        F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"),
    )


def register_date(c: str | Column, first_token: bool = True) -> Column:
    """Parse register date text: d/M/yyyy, then yyyy-M-d, then d-M-yyyy.

    With first_token the text before the first space is used (a trailing time is ignored);
    otherwise the whole trimmed text must match. Impossible dates give null; day always
    comes before month in the slash and dash forms."""
    t = strip_ws(c)
    if first_token:
        t = F.substring_index(t, " ", 1)
    return F.coalesce(
        F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(t, "d/M/yyyy")),
        F.when(t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(t, "yyyy-M-d")),
        F.when(t.rlike(r"^\d{1,2}-\d{1,2}-\d{4}$"), F.try_to_date(t, "d-M-yyyy")),
    )


def locale_number(c: str | Column) -> Column:
    """Swedish or English number text to a double.

    No-break spaces become spaces, the text is trimmed and all spaces are removed; a text
    with commas and no dot uses the comma as decimal mark; the first -?digits([.,]digits)?
    is read with ',' as '.'. '1 234,50' is 1234.5; '1,234' and '1.234,56' are 1.234."""
    s = F.replace(strip_ws(F.translate(col_(c), "\u00a0", " ")), F.lit(" "), F.lit(""))
    s = F.when(s.contains(",") & ~s.contains("."), F.translate(s, ",", ".")).otherwise(s)
    pattern = r"-?\d+(?:[.,]\d+)?"
    num = F.regexp_extract(s, pattern, 0)
    return F.when(s.rlike(pattern), F.translate(num, ",", ".").cast("double"))


def upper_key(c: str | Column) -> Column:
    """Identity key of a name: outer Unicode whitespace removed, upper-cased."""
    return F.upper(strip_ws(c))


# HTML helpers ------------------------------------------------------------------------

def html_unescape(c: str | Column) -> Column:
    """Decode HTML character references (named and numeric) on the JVM side."""
    c = col_(c)
    return F.when(
        F.instr(c, "&") > 0,
        F.reflect(
            F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"),
            F.replace(c, F.lit("&apos;"), F.lit("&#39;")),
        ),
    ).otherwise(c)


def html_cell_text(c: str | Column) -> Column:
    """Text of an HTML cell: inner tags dropped, entities decoded, trimmed, empty as null."""
    return blank_to_null(strip_ws(html_unescape(F.regexp_replace(col_(c), r"<[^>]*>", ""))))
