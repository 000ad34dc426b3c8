"""Text column expressions: stripping, flag encoding and path parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag spellings, compared after stripping white space and lower-casing.
TRUE_WORDS = ("yes", "y", "true", "t", "1")
FALSE_WORDS = ("no", "n", "false", "f", "0")

_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col) -> Column:
    """Remove leading and trailing space, tab, CR and LF (``trim`` keeps tabs)."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def encode_flag(col) -> Column:
    """Yes/no text to 1.0 / 0.0; anything else, empty text and null give null."""
    t = F.lower(strip(_c(col)))
    return (F.when(t.isin(*TRUE_WORDS), F.lit(1.0))
            .when(t.isin(*FALSE_WORDS), F.lit(0.0))
            .otherwise(F.lit(None).cast("double")))


def encode_label(col) -> Column:
    """Boolean label to 1.0 / 0.0, null kept."""
    return _c(col).cast("double")


def path_segment(col, index: int) -> Column:
    """One '/'-separated segment of a path; negative indexes count from the end."""
    parts = F.split(_c(col), "/")
    if index < 0:
        return F.when(F.size(parts) >= -index, F.element_at(parts, index))
    return F.element_at(parts, index + 1)


def class_from_path(col) -> Column:
    """The containing folder's name: the second-to-last path segment."""
    return path_segment(col, -2)


def file_from_path(col) -> Column:
    return path_segment(col, -1)


def count_char(col, ch: str) -> Column:
    c = _c(col)
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))
