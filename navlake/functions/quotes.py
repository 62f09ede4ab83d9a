"""Parse the index level from a polled JSON payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    transform,
    when,
)

from navlake.functions.text import as_finite_number, strip

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of payload"


def is_whole_json(payload: Column) -> Column:
    """Check whether ``payload`` is exactly one valid JSON value.

    Spark's JSON functions stop after the first value. The payload is therefore parsed as the first element of an
    array, and is valid only if the next element is the appended sentinel.
    """
    elements = from_json(
        concat(lit("["), payload, lit(f',"{_END_SENTINEL}"]')),
        "array<string>",
        _STRICT_JSON,
    )
    return get(elements, 1).eqNullSafe(_END_SENTINEL)


def quoted_level(payload: Column) -> Column:
    """Extract ``data[0].lastPrice``, a JSON number or string, as a finite double; null for a failed poll."""
    price_text = when(
        is_whole_json(payload), strip(get_json_object(payload, "$.data[0].lastPrice"))
    )
    # Bind the text to a lambda variable so the payload is parsed once, however often the conversion references it.
    return transform(array(price_text), as_finite_number)[0]
