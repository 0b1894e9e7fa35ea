"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept in a unit: Unicode letters, digits (including superscripts such as the 2 in m²),
# underscore and whitespace. Everything else ("°", "/", "%") is deleted, so "°C" becomes "C".
UNIT_JUNK_PATTERN = r"(?U)[^\p{L}\p{N}_\s]"


def strip_quotes(c: Column | str) -> Column:
    """Remove all leading and trailing double quotes; inner quotes and spaces stay."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit('"'))


def clean_units(c: Column | str) -> Column:
    """Delete every character that is neither a Unicode letter or digit, underscore nor whitespace."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, UNIT_JUNK_PATTERN, "")


def empty_to_null(c: Column | str) -> Column:
    """The empty string becomes NULL; nothing is trimmed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col, F.lit(""))


def join_list(c: Column | str, sep: str = ", ") -> Column:
    """Join an array of values into one text; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_join(col.cast("array<string>"), sep)


def first_word_label(c: Column | str) -> Column:
    """Display label of a measure: its first word, title-cased ("nitrogen dioxide" -> "Nitrogen")."""
    col = F.col(c) if isinstance(c, str) else c
    return F.initcap(F.substring_index(F.regexp_replace(col, "_", " "), " ", 1))
