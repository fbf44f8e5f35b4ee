"""Scalar column expressions: casts, defaults, dates and display formatting.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text searched in product titles when a dashboard search is null or empty.
DEFAULT_SEARCH = "Amazon"

# Mark shown for a verified purchase in the result table: U+2714 U+FE0F.
VERIFIED_MARK = "✔️"

# Literal markup removed from review bodies before display, in removal order.
LINE_BREAK_TAG = "<br />"
QUOTE_ENTITY = "&#34;"

_SECONDS_PER_DAY = 86400


def cast_verified(c: Column) -> Column:
    """Parse a verified flag written as text (``Y``/``N``, ``true``, ...).

    Unrecognised text, such as ``?`` or the empty string, gives null.
    """
    return c.try_cast("boolean")


def cast_rating(c: Column) -> Column:
    """Truncate a numeric rating toward zero; out-of-range or NaN gives null."""
    return c.try_cast("int")


def cast_votes(c: Column, strip_thousands: bool = False) -> Column:
    """Read a vote count written as text as a plain integer.

    Surrounding white space is allowed; anything else (``1,234``, ``3.5``)
    gives null.  With ``strip_thousands`` the separators are removed first.
    """
    if strip_thousands:
        c = F.regexp_replace(c, ",", "")
    return c.try_cast("int")


def contains_marker(c: Column, marker: str) -> Column:
    """Case-sensitive literal test; null input gives null (which filters out)."""
    return c.contains(F.lit(marker))


def utc_date(epoch_seconds: Column) -> Column:
    """The UTC calendar day of an epoch-seconds value, whatever the session zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(_SECONDS_PER_DAY)).cast("int"))


epoch_seconds_to_date = utc_date


def epoch_seconds_to_text(epoch_seconds: Column) -> Column:
    """Render epoch seconds as its UTC day, ``yyyy-MM-dd``."""
    return utc_date(epoch_seconds).cast("string")


def text_to_date(c: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text as a date; unparsable text gives null."""
    return F.try_to_date(c, "yyyy-MM-dd")


def epoch_millis_to_timestamp(c: Column) -> Column:
    """Decode epoch milliseconds, as search services return dates."""
    return F.timestamp_millis(c)


def format_date(c: Column) -> Column:
    """Render a date or timestamp as ``yyyy-MM-dd``."""
    return F.date_format(c, "yyyy-MM-dd")


def verified_mark(c: Column, mark: str = VERIFIED_MARK) -> Column:
    """True becomes the check mark, false the empty string, null stays null."""
    return F.when(c, F.lit(mark)).when(~c, F.lit(""))


def strip_line_breaks(c: Column) -> Column:
    """Delete each literal ``<br />``; other tags stay."""
    return F.replace(c, F.lit(LINE_BREAK_TAG), F.lit(""))


def strip_quote_entities(c: Column) -> Column:
    """Delete each literal ``&#34;`` (it is removed, not decoded)."""
    return F.replace(c, F.lit(QUOTE_ENTITY), F.lit(""))


def narrow_count(c: Column) -> Column:
    """Narrow a 64-bit count or sum to the stored 32-bit type; what is too large for it becomes its largest value."""
    return F.least(c, F.lit(2**31 - 1)).cast("int")


def split_search_input(c: Column, default: str = DEFAULT_SEARCH) -> Column:
    """Split a dashboard search into ``struct(title_query, body_query)``.

    Null or empty input searches titles for ``default``.  Input containing
    ``+`` is split at every ``+``: the first piece is the title query, the
    second the body query, and further pieces are ignored; either piece may be
    empty.  Any other input, including only spaces, is the title query as is.
    """
    pieces = F.split(c, r"\+", -1)
    has_plus = c.contains("+")
    empty = c.isNull() | (c == F.lit(""))
    title = F.when(empty, F.lit(default)).when(has_plus, F.get(pieces, 0)).otherwise(c)
    body = F.when(~empty & has_plus, F.get(pieces, 1))
    return F.struct(title.alias("title_query"), body.alias("body_query"))
