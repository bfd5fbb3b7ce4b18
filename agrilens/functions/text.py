"""Text column expressions: labels, white space, bands and compact numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agrilens.functions.numeric import round_half_away

# Characters stripped as white space at both ends of a text: the Unicode
# White_Space set plus the four ASCII separators that Python also strips.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; inner spacing is kept."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def capitalize_first(c: Column | str) -> Column:
    """First character upper-cased, every other character lower-cased.

    'pearl millet' gives 'Pearl millet': only the first word changes, unlike
    ``initcap``. Null stays null.
    """
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, F.lit(2), F.length(c))))


def district_label(dist: Column | str, state: Column | str) -> Column:
    """'District (State)', null when either part is null."""
    return F.concat(_col(dist), F.lit(" ("), _col(state), F.lit(")"))


def ph_band(avg_ph: Column | str) -> Column:
    """'acidic' below 6.0, 'alkaline' above 7.5, else 'neutral'; null stays null."""
    c = _col(avg_ph)
    return (F.when(c < 6.0, F.lit("acidic"))
            .when(c > 7.5, F.lit("alkaline"))
            .when(c.isNotNull(), F.lit("neutral")))


def _trim_zero_fraction(text: Column) -> Column:
    # '2.50' stays, '3.00' -> '3', '1.0' -> '1'
    return F.regexp_replace(text, r"\.0+$", "")


def compact_number(n: Column | str) -> Column:
    """Short form of a large number: 2.50B, 3B, 1.5M, 12k, 950.

    Billions keep two decimals and millions one, dropping an all-zero
    fraction; thousands and smaller numbers have none. Decimals round half
    away from zero.
    """
    n = _col(n)
    billions = F.format_number(round_half_away(n / F.lit(1e9), 2), 2)
    millions = F.format_number(round_half_away(n / F.lit(1e6), 1), 1)
    thousands = round_half_away(n / F.lit(1e3), 0).cast("long").cast("string")
    units = round_half_away(n, 0).cast("long").cast("string")
    return (F.when(n.isNull(), F.lit(None).cast("string"))
            .when(n >= 1e9, F.concat(_trim_zero_fraction(F.regexp_replace(billions, ",", "")), F.lit("B")))
            .when(n >= 1e6, F.concat(_trim_zero_fraction(F.regexp_replace(millions, ",", "")), F.lit("M")))
            .when(n >= 1e3, F.concat(thousands, F.lit("k")))
            .otherwise(units))
