"""SQL column width semantics: length is in code points, and only trailing spaces may overflow."""

from pyspark.sql import Column
from pyspark.sql.functions import length, octet_length, rpad, rtrim, substring


def exceeds_width(text: Column, width: int) -> Column:
    """Return whether the text exceeds ``width`` even without its trailing spaces."""
    # Check the byte length first: it needs no scan of the string and rules out most values.
    return (octet_length(text) > width) & (length(rtrim(text)) > width)


def needs_trimming(text: Column, width: int) -> Column:
    """Return whether the text exceeds ``width`` only because of its trailing spaces."""
    return (length(text) > width) & ~exceeds_width(text, width)


def fit_width(text: Column, width: int, padded: bool) -> Column:
    """Truncate to ``width`` and right-pad with spaces if ``padded``. Nulls are preserved."""
    return rpad(text, width, " ") if padded else substring(text, 1, width)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only spaces."""
    return rtrim(text) == ""
