"""Strict parsers from text to typed values.

Spark's casts are lenient in places that matter for dirty feeds (a cast to
double accepts '1.5d', '0x1p3' and 'Infinity'; JSON parsing accepts trailing
text), so each parser first checks the text against the accepted grammar and
only then uses ``try_cast``, which yields NULL instead of raising under ANSI
mode. Everything is a native Column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.text import strip_ws

# ISO 8601 instant: date, 'T' or space, time, optional fraction, optional
# 'Z' or +/-HH:MM offset. Compact forms such as 20251007T020000Z do not match.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

# Plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# The all-zero datetime some ERP tables use for "not set".
ZERO_DATETIME = "0000-00-00 00:00:00"

# The next number outside strings, after whatever stands before it.
JSON_NUMBER = r'''\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'''

# Options that make Spark's JSON reader reject what strict JSON rejects.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_instant(c: Column | str) -> Column:
    """ISO 8601 text to an absolute timestamp; text without a zone is UTC.

    Impossible dates and times (month 13, hour 25, 30 February) give NULL, as
    does any text outside the grammar. The result does not depend on the
    session time zone, because zone-less text gets an explicit 'Z'.
    """
    s = _col(c)
    has_zone = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")  # enough for text that matches the grammar
    zoned = F.when(has_zone, s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


def is_instant_text(c: Column | str) -> Column:
    """True when the text parses as an ISO 8601 instant (NULL gives false)."""
    return to_instant(c).isNotNull()


def to_float(c: Column | str) -> Column:
    """Decimal text, stripped of white space, to double; anything else gives NULL."""
    s = strip_ws(_col(c))
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def to_integer(c: Column | str) -> Column:
    """Decimal text truncated toward zero to a long ('20.0' -> 20, '-3.7' -> -3)."""
    s = strip_ws(_col(c))
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("decimal(38,9)").try_cast("bigint"))


def to_unsigned(c: Column | str) -> Column:
    """Leading digits after leading spaces as a long, 0 when there are none.

    Mirrors a MySQL unsigned cast of a line-number string: '10A' -> 10,
    'A1' -> 0, '' -> 0, and NULL stays NULL.
    """
    s = _col(c)
    digits = F.regexp_extract(s, r"^ *(\d+)", 1)
    return F.when(s.isNotNull(), F.when(digits == "", F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint")))


def to_decimal6(c: Column | str) -> Column:
    """Round to six decimal places (half away from zero) as decimal(18,6)."""
    return _col(c).try_cast("decimal(18,6)")


def to_date(c: Column | str) -> Column:
    """Full ISO date text (year, month and day) to a date; a trailing time of day is ignored."""
    s = F.trim(_col(c).cast("string"))
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}([T ]|$)"), s.try_cast("date"))


def json_object_to_map(c: Column | str) -> Column:
    """Strict JSON object text to map<string,string>; malformed gives NULL.

    Values become text: strings unquoted, numbers and booleans as written,
    nested values as JSON text, and JSON null as a NULL map value.
    """


    def parse(text: Column) -> Column:
        # as the only item of an array, so that text after the object makes it malformed
        parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
        return F.when(F.size(parsed) == 1, parsed[0])

    # The parser writes fractions anew (1.50 as 1.5), so a second parse sees all numbers as strings. Nested values,
    # whose numbers stand in their text, come from the first.
    text, plain = _col(c), parse(_col(c))
    quoted = parse(F.regexp_replace(text, JSON_NUMBER, '$1"$2"'))
    nested = plain.isNull() | F.exists(F.map_values(plain), lambda v: v.rlike(r"^[\[{]"))
    mixed = F.map_zip_with(plain, quoted, lambda _, a, b: F.when(a.rlike(r"^[\[{]"), a).otherwise(b))
    return F.when(~text.rlike(r"[0-9][.eE]|-0"), plain).when(nested, mixed).otherwise(quoted)


def look_back(as_of: Column, days: int | Column) -> Column:
    """The instant ``days`` days before ``as_of``."""
    d = days if isinstance(days, Column) else F.lit(days)
    return as_of - F.make_dt_interval(d)


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(c: Column | str) -> Column:
    """The start of the UTC hour containing an instant, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def utc_text(c: Column | str) -> Column:
    """An instant as ISO text in UTC, such as 2025-10-01T08:00:00Z, whatever the session time zone."""
    seconds = (F.unix_micros(_col(c)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.concat(F.translate(utc.cast("string"), " ", "T"), F.lit("Z"))
