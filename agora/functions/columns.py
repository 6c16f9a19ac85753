"""Typed cleaning, rounding and aggregation helpers as Spark Columns."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: space, no-break space, ogham space mark,
# en quad through hair space, narrow no-break space, medium mathematical
# space and ideographic space. Tabs and newlines are kept.
UNICODE_SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# A lenient time is 'YYYY-MM-DD HH:MM:SS' with an optional fraction, or a bare
# 'YYYY-MM-DD'. Shapes such as '2023-02' or '2022' are not times.
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def trim_spaces(col: Column | str) -> Column:
    """Trim the Unicode space characters of ``UNICODE_SPACES`` from both ends."""
    return F.trim(_col(col), F.lit(UNICODE_SPACES))


def lenient_timestamp(col: Column | str) -> Column:
    """Text → TIMESTAMP_NTZ, or NULL when the text names no real instant."""
    c = _col(col)
    return F.when(c.rlike(_TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))


def lenient_date(col: Column | str) -> Column:
    """'YYYY-MM-DD' text naming a real calendar day → DATE, else NULL."""
    c = _col(col)
    return F.when(c.rlike(_DATE_SHAPE), c.try_cast("date"))


def strict_int(col: Column | str, name: str = "value") -> Column:
    """INT cast that fails the job on a present value that is not an integer.

    Explicit, so the failure does not depend on the session's ANSI setting.
    """
    c = _col(col)
    as_int = c.try_cast("int")
    integer_text = c.cast("string").rlike(r"^\s*[+-]?[0-9]+\s*$")
    bad = c.isNotNull() & ~(integer_text & as_int.isNotNull())
    message = F.concat(F.lit(f"not an integer in {name}: "), c.cast("string"))
    return F.when(bad, F.raise_error(message).cast("int")).otherwise(as_int)


def rounded_int(col: Column | str) -> Column:
    """Numeric text → INT rounded half away from zero ('2.5' → 3); else NULL."""
    return F.round(_col(col).cast("string").try_cast("decimal(38,9)"), 0).try_cast("int")


def r2(col: Column | str) -> Column:
    """Two-decimal rounding of a double as round(x × 100) / 100, halves away from zero."""
    return F.round(_col(col) * F.lit(100.0)) / F.lit(100.0)


def money_sum(col: Column | str) -> Column:
    """Exact sum of money amounts, NULL over no non-NULL value.

    Amounts are two-decimal currency values. Summing whole cents as integers
    makes the total exact and independent of partitioning and row order.
    """
    cents = F.round(_col(col) * F.lit(100.0)).cast("long")
    return F.sum(cents) / F.lit(100.0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def delay_pct(is_delayed: Column | str) -> Column:
    """r2 of 100 × late / known outcomes; NULL when no outcome is known."""
    flag = _col(is_delayed)
    return r2(safe_ratio(F.lit(100.0) * F.count_if(flag), F.count(flag)))


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Calendar-day difference between the dates of two times (23:59 → 00:01 is 1)."""
    return F.datediff(_col(end), _col(start)).cast("long")


def _folding_table() -> tuple[str, str]:
    """Pairs (accented letter, base letter) generated from Unicode decompositions.

    Covers Latin-1 Supplement through Latin Extended-B and Latin Extended
    Additional: every character whose compatibility decomposition, with
    combining marks removed, is a single character.
    """
    sources, targets = [], []
    for block in (range(0x00A0, 0x0250), range(0x1E00, 0x1F00)):
        for code in block:
            ch = chr(code)
            base = "".join(c for c in unicodedata.normalize("NFKD", ch)
                           if not unicodedata.combining(c))
            if len(base) == 1 and base != ch:
                sources.append(ch)
                targets.append(base)
    return "".join(sources), "".join(targets)


_FOLD_FROM, _FOLD_TO = _folding_table()


def fold_text(col: Column | str) -> Column:
    """Lower-case, remove accents and strip surrounding whitespace.

    'Visão Geral ' becomes 'visao geral'. Accented letters map to their base
    letter; stray combining marks are dropped.
    """
    lowered = F.lower(_col(col))
    folded = F.regexp_replace(F.translate(lowered, _FOLD_FROM, _FOLD_TO), r"\p{M}+", "")
    return F.regexp_replace(folded, r"(?U)^\s+|\s+$", "")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
