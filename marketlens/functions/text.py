"""Text normalisation expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(col: Column | str) -> Column:
    """Trim, collapse inner white-space runs to one space and lower-case.

    Case and spacing variants of one name ("Foo  Bar", " foo bar") become
    the same key. White space is matched in the Unicode sense.
    """
    return F.lower(F.trim(F.regexp_replace(col, r"(?U)\s+", " ")))


def parse_number(col: Column | str) -> Column:
    """Text to double; empty, placeholder ('tbd') or unparsable text is NULL.

    NaN and infinities are not valid measurements and are NULL as well.
    """
    value = F.trim(col).try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)
