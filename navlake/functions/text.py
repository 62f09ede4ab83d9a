"""Parse fields, codes, prices and dates from the semicolon-delimited price files.

All conversions return null for invalid input instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    instr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from navlake.tables import PRICE

# The characters with the Unicode White_Space property. Feeds pad fields with tabs and no-break spaces.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0            " "    　"
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_PRINTABLE_ASCII = r"\A[ -~]*\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_FEED_DATE = rf"(?i)\A[0-9]{{1,2}}-(?:{'|'.join(MONTH_NAMES)})-(?!0000)[0-9]{{4}}\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"
# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def split_plain(line: Column) -> Column:
    """Split ``line`` on every semicolon and trim each field, keeping empty fields."""
    fields = split(line, ";")
    # Trimming costs more than splitting, and a cheap check lets most lines skip it.
    is_padded = (
        line.startswith(" ")
        | line.endswith(" ")
        | line.contains(" ;")
        | line.contains("; ")
    )
    return when(
        is_padded | ~line.rlike(_PRINTABLE_ASCII), transform(fields, strip)
    ).otherwise(fields)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)


def split_quoted(line: Column) -> Column:
    """Split ``line`` on unquoted semicolons, then unquote and trim each field.

    A field is quoted only if its first character is a quote. Within quotes, a doubled quote is an escaped quote.
    Text after the closing quote is kept.
    """
    raw_fields = regexp_extract_all(
        concat(lit(";"), line), lit(f';((?:"{_INSIDE_QUOTES}"?)?[^;]*+)'), 1
    )
    fields = transform(raw_fields, lambda field: strip(_unquote(field)))
    return when(line.contains('"'), fields).otherwise(split_plain(line))


def is_digits(text: Column, min_length: int, max_length: int | None = None) -> Column:
    """Check whether ``text`` consists solely of ``min_length`` to ``max_length`` ASCII digits."""
    return text.rlike(rf"\A[0-9]{{{min_length},{max_length or ''}}}\z")


def as_code(text: Column) -> Column:
    """Parse a scheme or fund house code of 1 to 18 digits."""
    return when(is_digits(text, 1, 18), text.try_cast("bigint"))


def as_price(text: Column) -> Column:
    """Parse a number as a ``PRICE`` decimal, rounding half away from zero; null on overflow."""
    # For scientific notation, check the magnitude as a double first: casting 1e-999999999 to decimal stalls the task.
    magnitude = F.abs(text.try_cast("double"))
    return (
        when((text == "") | ~text.rlike(_NUMBER), lit(None).cast(PRICE))
        .when(~text.contains("e") & ~text.contains("E"), text.try_cast(PRICE))
        .when(magnitude < 1e-5, lit(0).cast(PRICE))
        .when(magnitude < 1e7, text.try_cast(PRICE))
    )


def as_finite_number(text: Column) -> Column:
    """Parse a decimal number as a double; null on overflow."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def as_feed_date(text: Column) -> Column:
    """Parse a date such as ``5-Aug-2025``. The month name is case-insensitive.

    The text is rearranged into ISO order and cast, which is faster than a format pattern and independent of the
    session's time parser policy.
    """
    position = instr(lit("".join(MONTH_NAMES).lower()), lower(substring(text, -8, 3)))
    month = ((position + 2) / 3).cast("int")
    iso = concat_ws("-", substring(text, -4, 4), month, substring_index(text, "-", 1))
    return when(text.rlike(_FEED_DATE), iso.try_cast("date"))


def as_bar_date(text: Column) -> Column:
    """Parse the date part of an ISO date or timestamp, ignoring any time or time zone."""
    return when(text.rlike(_ISO_DATE), substring(text, 1, 10).try_cast("date"))
