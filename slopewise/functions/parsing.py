"""Lenient numeric parsing of typed-in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), and an optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(text: Column | str) -> Column:
    """The text with outer white space removed, as a double when it is a plain decimal.

    Anything else (thousands separators, currency words, ``n/a``, empty text,
    null) gives null; a bad value never fails the job.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.btrim(col, F.lit(WHITE_SPACE))
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("double"))


def price_value(text: Column | str = "price") -> Column:
    """The listing price as a double, the label of the price model."""
    return parse_decimal(text)
