"""Parse the fund family and plan from scheme names. A fund is sold as several plans, each with its own scheme code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    when,
)

# Keywords that start the plan suffix of a scheme name, and keywords that identify the plan's options.
PLAN_WORDS = ("regular", "direct", "retail", "institutional")
OPTION_WORDS = (
    "growth",
    "payout",
    "dividend",
    "idcw",
    "reinvestment",
    "bonus",
    "plan",
    "option",
)

# Matches the last plan keyword. A keyword before "fund", as in "Regular Savings Fund", is part of the fund name.
_PLAN = rf" ({'|'.join(PLAN_WORDS)})(?: |\z)(?!(?:.* )?(?:{'|'.join(PLAN_WORDS)}|fund)(?: |\z))"


def name_words(text: Column) -> Column:
    """Tokenize ``text`` into lowercase alphanumeric words."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def fund_family(scheme_name: Column) -> Column:
    """Return the normalized name shared by a fund's plans, without the plan suffix or trailing option keywords."""
    fund_name = regexp_replace(
        array_join(name_words(scheme_name), " "), f"{_PLAN}.*", ""
    )
    return regexp_replace(fund_name, rf"(?: (?:{'|'.join(OPTION_WORDS)}))++\z", "")


def growth_plan(scheme_name: Column) -> Column:
    """Return the plan keyword of a growth (non-distributing) scheme, or an empty string for any other scheme."""
    normalized_name = array_join(name_words(scheme_name), " ")
    options = split(substr(normalized_name, length(fund_family(scheme_name)) + 1), " ")
    return when(
        array_contains(options, "growth"), regexp_extract(normalized_name, _PLAN, 1)
    ).otherwise("")
