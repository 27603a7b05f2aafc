"""Splitting delimited lines and reading their tokens as doubles.

The rules follow Java's ``String.split`` and ``Double.parseDouble``, which is
how the point files were originally read:

* a line is split by a regular expression and trailing empty fields are
  dropped (``"1,2,,"`` has two fields, ``"1,,2"`` three, ``",,"`` none); a line
  with no separator at all, the empty line included, is one field;
* an empty token, or one made only of ASCII letters with an optional final dot
  (``NA``, ``null``, ``NaN``, ``Infinity``, ``Mr.``), reads as ``0.0``;
* any other token is trimmed of characters up to U+0020 and must then be a
  Java floating-point literal (``1.5f``, ``2d``, ``1e-05``, ``0x1p3``,
  ``-Infinity``); anything else (``N/A``, ``"1"``, a lone space, a Unicode
  minus, a no-break space, a byte-order mark) is invalid.

All of it is built from Spark SQL expressions, so parsing stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from softcluster.functions.binding import let

# All patterns end with \z: a dollar sign would also match before a final line break.

# Tokens that read as 0.0 before any number parsing: ASCII letters, optional final dot.
LETTERS_PATTERN = r"^[a-zA-Z]+\.?\z"

# Characters Java's String.trim removes: everything up to and including U+0020.
TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Java's floating-point literal grammar (Double.valueOf), after trimming:
# optional sign; NaN, Infinity, a decimal literal or a hexadecimal literal with
# a binary exponent; an optional f/F/d/D suffix on the numeric forms.
JAVA_DOUBLE_PATTERN = (
    r"^[+-]?(NaN|Infinity|("
    r"([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?"
    r"|\.[0-9]+([eE][+-]?[0-9]+)?"
    r"|(0[xX][0-9a-fA-F]+\.?|0[xX][0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
    r")[fFdD]?))\z"
)


# In tokens of these characters alone, whatever Spark's own cast can read is a number under the rules above.
PLAIN_PATTERN = r"^[0-9+\-.eE ]*\z"


def split_fields(value: Column, sep: Column | str) -> Column:
    """Split ``value`` by the regular expression ``sep`` like Java's ``split``.

    Trailing empty fields are dropped; a value without any separator match,
    including the empty string, stays a single field.
    """
    sep_col = F.lit(sep) if isinstance(sep, str) else sep

    def trailing_dropped(parts: Column) -> Column:
        # 1-based position, from the end, of the last non-empty field (0 if none).
        last_from_end = F.array_position(F.reverse(F.transform(parts, lambda t: t != F.lit(""))), True)
        kept = F.when(last_from_end == 0, F.lit(0)).otherwise(F.size(parts) - last_from_end + 1)
        return F.slice(parts, 1, kept)

    def kept(parts: Column) -> Column:
        return F.when(F.element_at(parts, -1) != F.lit(""), parts).otherwise(trailing_dropped(parts))

    split = let(F.split(value, sep_col, -1), kept)
    return F.when(value == F.lit(""), F.array(F.lit(""))).otherwise(split)


def token_is_zero(token: Column) -> Column:
    """True for tokens that read as 0.0: empty, or ASCII letters with an optional final dot."""
    return (token == F.lit("")) | token.rlike(LETTERS_PATTERN)


def token_is_valid(token: Column) -> Column:
    """True when the token reads as a double under the Java rules."""
    trimmed = F.regexp_replace(token, TRIM_PATTERN, "")
    return token_is_zero(token) | trimmed.rlike(JAVA_DOUBLE_PATTERN)


def token_value(token: Column) -> Column:
    """The double a token stands for; null when the token is invalid."""

    def number(trimmed: Column) -> Column:
        return F.when(trimmed.rlike(JAVA_DOUBLE_PATTERN), trimmed.try_cast("double"))

    return F.when(token_is_zero(token), F.lit(0.0)).otherwise(
        let(F.regexp_replace(token, TRIM_PATTERN, ""), number)
    )


def parse_tokens(tokens: Column) -> tuple[Column, Column]:
    """``(values, valid)`` for an array of tokens.

    ``values`` holds one double per token (null for an invalid token) and
    ``valid`` is true when every token is valid, that is when no value is null.
    Lines of plain numbers are cast whole; only the others are read token by token.
    """
    plain = F.when(F.array_join(tokens, " ").rlike(PLAIN_PATTERN), tokens.try_cast("array<double>"))

    def read(cast: Column) -> Column:
        return F.when(F.forall(cast, lambda v: v.isNotNull()), cast).otherwise(F.transform(tokens, token_value))

    values = let(plain, read)
    return values, F.forall(values, lambda v: v.isNotNull())


def all_finite(values: Column) -> Column:
    """True when every element of a double array is finite (no NaN or infinity)."""
    # NaN is larger than infinity.
    return F.forall(values, lambda v: F.abs(v) < F.lit(float("inf")))


def any_infinite(values: Column) -> Column:
    """True when some element of a double array is +/- infinity."""
    return F.exists(values, lambda v: (v == F.lit(float("inf"))) | (v == F.lit(float("-inf"))))
