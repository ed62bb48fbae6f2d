"""Strict parsing of numbers in delimited text.

A number is an optional ``+`` or ``-`` followed by digits only: no spaces,
no decimal point, and it must fit the target type. Spark's own cast trims
white space, so the pattern is checked first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"  # $ would also match before a final line break


def strict_integer(text, type_name: str = "bigint") -> Column:
    """The integer in ``text`` as ``type_name``, or null when it is not a valid one."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))
