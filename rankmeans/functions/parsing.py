"""Expressions that split and parse headerless comma-separated lines.

All parsing stays in Spark's own expressions (regular expressions, ``split``
and ``try_cast``), so it runs in whole-stage code generation and never throws
on bad input whatever the session's ANSI setting; validity is decided by the
patterns below and reported as a reason.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number is a signed decimal or E-notation literal, optionally padded with
# ASCII spaces, tabs or carriage returns.  NaN, Infinity, words, empty fields
# and non-ASCII characters (Unicode minus, no-break space) do not match.
NUMBER_PATTERN = r"^[ \t\r]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\r]*\z"

# The same within a line; nothing that one part has taken is tried again, so odd lines cost no more than others.
ONE_NUMBER = r"[ \t\r]*+[+-]?+(?:[0-9]++(?:[.][0-9]*+)?+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t\r]*+"

# Characters that no number, padding or comma has.  Without them a text can be cast exactly when it is
# a number, as names such as NaN, type suffixes and hexadecimal digits are ruled out.
FOREIGN_CHARACTER = r"[^0-9.,+eE \t\r-]"

# Numbers from here on have no 32-bit float; a line with one is set aside like one with a word.
FLOAT_LIMIT = 3.4028235677973366e38

# A blank line holds nothing but ASCII white space.
BLANK_PATTERN = r"^[ \t\n\x0B\f\r]*\z"

# Padding removed from a number before it is cast.
PADDING_PATTERN = r"^[ \t\r]+|[ \t\r]+\z"

# Reasons a line is set aside, in the order they are tested.
REASON_BLANK = "blank"
REASON_WRONG_WIDTH = "wrong_width"
REASON_NOT_A_NUMBER = "not_a_number"
REASON_NO_FIELD = "no_field"

# The nine review fields of a staff-review line, in file order.
REVIEW_FIELDS = [
    "self_score",
    "eval_score",
    "projects",
    "monthly_hours",
    "tenure_years",
    "incident",
    "left_flag",
    "promoted",
    "pay_band",
]
REVIEW_WIDTH = len(REVIEW_FIELDS)


def split_fields(value: Column) -> Column:
    """Split at every comma, then drop trailing empty fields but keep the first.

    ``'1,2,,'`` gives ``['1', '2']``; ``''`` and ``',,,'`` give ``['']``.
    """
    return F.split(F.rtrim(value, F.lit(",")), ",", -1)


def is_blank(value: Column) -> Column:
    return value.rlike(BLANK_PATTERN)


def is_number(field: Column, limit: float = FLOAT_LIMIT) -> Column:
    """True when the field is a number below ``limit``, by default one that a 32-bit float can hold; null fields are not numbers."""
    fits = F.abs(field.try_cast("double")) < limit
    return F.coalesce(field.rlike(NUMBER_PATTERN) & fits, F.lit(False))


def strip_padding(field: Column) -> Column:
    return F.regexp_replace(field, PADDING_PATTERN, "")


def to_float(field: Column) -> Column:
    """The field as a 32-bit float when it is a number, else null."""
    return F.when(is_number(field), field.try_cast("float"))


def to_double(field: Column) -> Column:
    """The field as a 64-bit double when it is a number, else null."""
    return F.when(is_number(field), strip_padding(field).try_cast("double"))


def line_numbers(value: Column) -> Column:
    """Every field of a line as a double, null where it is not a number.

    Numbers beyond a 32-bit float are kept.  All fields are cast in one go, which
    costs far less than a pattern for each.
    """
    return split_fields(F.regexp_replace(value, FOREIGN_CHARACTER, "?")).try_cast("array<double>")


def fits_float(number: Column) -> Column:
    """Whether a 32-bit float can hold a number; null for null."""
    return F.abs(number) < FLOAT_LIMIT


def field_at(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based), or null when the line is shorter."""
    return F.get(fields, index)


def all_numbers_fixed(value: Column, fields: Column, width: int) -> Column:
    """The line is ``width`` numbers; one pattern for the whole line costs far less than one for each field."""
    row = rf"^{ONE_NUMBER}(?:,{ONE_NUMBER}){{{width - 1}}},*+\z"
    # Up to 38 digits without an exponent stay below the limit in any case.
    small = (F.length(value) <= 38) & ~value.contains("e") & ~value.contains("E")
    fit = small | F.forall(fields, lambda f: F.abs(f.try_cast("double")) < FLOAT_LIMIT)
    return F.coalesce(value.rlike(row) & fit, F.lit(False))


def line_reason(value: Column, fields: Column, width: int = REVIEW_WIDTH) -> Column:
    """Why a line is not a row of ``width`` numbers, or null when it is one."""
    return (
        F.when(all_numbers_fixed(value, fields, width), F.lit(None).cast("string"))
        .when(is_blank(value), F.lit(REASON_BLANK))
        .when(F.size(fields) != width, F.lit(REASON_WRONG_WIDTH))
        .otherwise(F.lit(REASON_NOT_A_NUMBER))
    )


def column_reason(value: Column, fields: Column, index: int) -> Column:
    """Why field ``index`` of a line is not usable, or null when it is a number."""
    return (
        F.when(is_blank(value), F.lit(REASON_BLANK))
        .when(F.size(fields) <= index, F.lit(REASON_NO_FIELD))
        .when(~is_number(field_at(fields, index)), F.lit(REASON_NOT_A_NUMBER))
    )


def vector_of(fields: Column) -> Column:
    """Every field as a double when all are numbers that a double can hold, else null."""
    return F.when(F.forall(fields, lambda f: is_number(f, math.inf)), F.transform(fields, lambda f: strip_padding(f).try_cast("double")))
