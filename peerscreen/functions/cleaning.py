"""Column expressions that clean identifiers and numbers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode White_Space plus the
# information separators U+001C..U+001F.
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"

# Suffix appended to listing codes that carry no exchange suffix yet.
DEFAULT_TICKER_SUFFIX = ".AX"

# A plain decimal number: optional sign, digits with at most one point,
# optional exponent.
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Text spellings of NaN and infinity, compared after trimming and lower-casing.
NON_FINITE_WORDS = ("nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")

_NON_FINITE_WORD_PATTERN = (
    "^" + WHITE_SPACE_CLASS + "*(?i:nan|[+-]?inf|[+-]?infinity)" + WHITE_SPACE_CLASS + "*$"
)

# How Spark's JSON reader renders bare NaN / Infinity tokens (and numbers that
# overflow a double) when a field is read as a string: the token in quotes.
_BARE_NON_FINITE_TOKEN = r'^"(?:NaN|Infinity|-Infinity)"$'


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode included."""
    return F.regexp_replace(
        col, "^" + WHITE_SPACE_CLASS + "+|" + WHITE_SPACE_CLASS + "+$", ""
    )


def is_blank(col: Column) -> Column:
    """True for null or text made only of white space."""
    return col.isNull() | (F.length(strip_white_space(col)) == 0)


def normalize_ticker(code: Column, suffix: str = DEFAULT_TICKER_SUFFIX) -> Column:
    """Provider ticker of a listing code.

    White space around the code is removed and the suffix is appended unless
    the code already names an exchange (holds a dot).  Case is kept.
    """
    stripped = strip_white_space(code)
    return F.when(stripped.contains("."), stripped).otherwise(F.concat(stripped, F.lit(suffix)))


def finite_double(raw: Column) -> Column:
    """Convert the text of a payload value to a finite double.

    A JSON number, or a string that after trimming is a plain decimal
    number, gives its value; anything else (junk text, booleans, objects,
    arrays, NaN, infinities, overflowing numbers) gives null.
    """
    text = strip_white_space(raw)
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def is_bare_non_finite(raw: Column) -> Column:
    """True when a payload value read as text was a number that is NaN or infinite, not a string."""
    return raw.rlike(_BARE_NON_FINITE_TOKEN)


def is_non_finite_value(raw: Column) -> Column:
    """True when a payload value read as text is NaN or infinite.

    Covers bare ``NaN``/``Infinity``/``-Infinity`` tokens and numbers too
    large for a double, as well as strings that spell NaN or infinity in any
    case with padding.
    """
    return is_bare_non_finite(raw) | raw.rlike(_NON_FINITE_WORD_PATTERN)


def sanitized_value(raw: Column) -> Column:
    """The value as the cache writer stores it: non-finite values become null."""
    return F.when(~is_non_finite_value(raw), raw)


def first_present(*raws: Column) -> Column:
    """First non-null value among ordered candidates.

    Zero and junk text count as present, so conversion must come after this.
    """
    return F.coalesce(*raws)
