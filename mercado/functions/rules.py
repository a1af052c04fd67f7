"""Column rules shared by the staging jobs.

Raw exports are all text. Four rules type them, each a plain Spark
expression so that the whole staging step stays inside whole-stage codegen:

* **int**  - trim spaces; an optional sign and digits cast to the integer
  type, anything else (``7.0``, tab padding, overflow) becomes null.
* **num**  - trim spaces; an unsigned decimal (``12`` or ``12.50``) cast to
  ``decimal(38,18)``; signs, exponents, decimal commas and ``.5`` become null.
* **ts**   - trim spaces; text that starts ``yyyy-MM-dd`` and is a real date
  or timestamp becomes ``timestamp_ntz`` (a bare date is midnight).
* **text** - trim spaces only.

"Trim" removes U+0020 spaces at both ends and nothing else, so tabs and
other white space survive.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by digits, anchored at the true end of input.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An unsigned decimal: digits with an optional '.' and digits.
UNSIGNED_DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# A date or timestamp is only tried when the text starts with yyyy-MM-dd.
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

STAGED_DECIMAL = "decimal(38,18)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.btrim(col_of(c), F.lit(" "))


def is_blank(c: str | Column) -> Column:
    """Null, or empty once spaces are trimmed."""
    t = trim_spaces(c)
    return t.isNull() | (t == "")


def int_rule(c: str | Column, dtype: str = "int") -> Column:
    t = trim_spaces(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(dtype))


def num_rule(c: str | Column, dtype: str = STAGED_DECIMAL) -> Column:
    t = trim_spaces(c)
    return F.when(t.rlike(UNSIGNED_DECIMAL_PATTERN), t.try_cast(dtype))


def is_unsigned_decimal(c: str | Column) -> Column:
    return trim_spaces(c).rlike(UNSIGNED_DECIMAL_PATTERN)


def money_rule(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """The num rule rounded half away from zero to ``scale`` places."""
    return F.round(num_rule(c), scale).try_cast(f"decimal({precision},{scale})")


def ts_rule(c: str | Column) -> Column:
    t = trim_spaces(c)
    return F.when(t.rlike(DATE_PREFIX_PATTERN), t.try_cast("timestamp_ntz"))


def text_rule(c: str | Column) -> Column:
    return trim_spaces(c)


def first_char_rule(c: str | Column) -> Column:
    """First character of the trimmed text; empty stays empty, null stays null."""
    return F.substring(trim_spaces(c), 1, 1)


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space; null if either part is null."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def exact_share(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as an exact decimal; null when whole is null or 0."""
    p = col_of(part).cast("decimal(20,0)")
    w = col_of(whole).cast("decimal(20,0)")
    return F.try_divide(p * F.lit(100), w)


def exact_ratio(part: str | Column, whole: str | Column) -> Column:
    """part / whole as an exact decimal; null when whole is null or 0."""
    return F.try_divide(col_of(part).cast("decimal(20,0)"), col_of(whole).cast("decimal(20,0)"))


def share_double(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as an unrounded double; null when whole is null or 0."""
    return F.try_divide(col_of(part).cast("double") * F.lit(100.0), col_of(whole).cast("double"))


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round half away from zero, returned as a double."""
    return F.round(col_of(c), places).cast("double")


def round_half_even(c: str | Column, places: int) -> Column:
    """Round half to even (banker's rounding), returned as a double."""
    return F.bround(col_of(c).cast("decimal(38,18)"), places).cast("double")


def fraction_size(n: str | Column, fraction: float = 0.01) -> Column:
    """max(1, n * fraction rounded half away from zero), computed exactly."""
    scaled = col_of(n).cast("decimal(20,0)") * F.lit(Decimal(str(fraction)))
    return F.greatest(F.lit(1), F.round(scaled, 0).cast("bigint"))
