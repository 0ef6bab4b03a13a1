"""Scalar column expressions used across the jobs.

They are built from Spark's own functions, so they stay inside whole-stage
code generation (or, for the higher-order array functions, inside the JVM)
and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal integer; the 64-bit range is checked by try_cast.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Characters that separate tokens: space, tab, line feed, carriage return and
# form feed.  Vertical tabs, no-break and ideographic spaces stay inside tokens.
TOKEN_SEPARATORS = r"[ \t\n\r\f]+"

# ASCII white space removed around session item lists and event actions.
ASCII_SPACES = " \t\n\x0b\f\r"

# A well-formed item code: two lower-case ASCII letters and six ASCII digits.
ITEM_CODE_PATTERN = r"^[a-z]{2}[0-9]{6}\z"


def strip_chars(col: Column, chars: str) -> Column:
    """Remove the given characters from both ends of a string (no regular expression)."""
    return F.btrim(col, F.lit(chars))


def folded(text: Column) -> Column:
    """``text`` in lower case by Unicode's rules, whatever the locale of the JVM."""
    return F.lower(F.collate(text, "UNICODE")).cast("string collate UTF8_BINARY")


def parse_long(token: Column) -> Column:
    """``token`` as a 64-bit integer, or null unless it is a signed decimal in range."""
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("bigint"))


def is_long(token: Column) -> Column:
    """True when ``token`` parses with :func:`parse_long`."""
    return parse_long(token).isNotNull()


def tokens(line: Column) -> Column:
    """The whitespace-delimited tokens of a line, as an array without empties."""
    return F.array_remove(F.split(line, TOKEN_SEPARATORS), "")


def valid_java_regex(pattern: Column) -> Column:
    """True when ``pattern`` compiles as a Java regular expression.

    Spark evaluates regular expressions with ``java.util.regex``; compiling the
    text the same way answers whether a job using it would run.
    """
    return F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()
