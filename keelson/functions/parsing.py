"""Column expressions that turn raw text fields into typed values.

Every function here returns a ``Column`` built only from Spark's built-in
expressions, so it stays inside whole-stage code generation and behaves the
same whether the session runs with ANSI mode on or off: nothing is cast
before a regular expression has proven the text well formed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A whole number: optional sign and digits only ('8006.7' is not one).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A calendar day at the start of a timestamp, followed by the end, a space or 'T'.
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)"
# A full timestamp: the day, a space or 'T', then HH:mm:ss with an optional fraction.
TIMESTAMP_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)$"
# Maximal runs of non-white-space characters: the fields of a corpus line.
FIELD_PATTERN = r"\S+"
# The same runs, with the part before the first ':' as a group.
TERM_PATTERN = r"(?=\S)([^\s:]*)\S*"

# Not-available codes of the position report fields.
SPEED_NOT_AVAILABLE = 102.3
COURSE_NOT_AVAILABLE = 360.0
HEADING_NOT_AVAILABLE = 511.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITE_SPACE = " \t\n\r\f\u000b"
DIGITS = "0123456789"


def trim_space(c: Column | str) -> Column:
    """Removes leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def _only(c: Column, allowed: str) -> Column:
    """True when every character of ``c`` is one of ``allowed`` (empty text included)."""
    return F.translate(c, allowed, "") == ""


def to_decimal(c: Column | str) -> Column:
    """Reads trimmed text as a decimal number; anything else ('n/a', '', '1e5') is NULL.

    Accepts exactly DECIMAL_PATTERN after trimming: the text may hold only
    digits, signs, points and white space, and must then parse as a number
    (Spark's cast trims surrounding white space and rejects misplaced signs,
    points or inner spaces). Plain string functions are used instead of a
    regular expression because they cost a fraction per row.
    """
    text = _col(c)
    return F.when(_only(text, DIGITS + "+-." + WHITE_SPACE), text.try_cast("double"))


def to_integer(c: Column | str) -> Column:
    """Reads trimmed text as a whole number (64-bit); '8006.7' and 'abc' are NULL."""
    text = _col(c)
    return F.when(_only(text, DIGITS + "+-" + WHITE_SPACE), text.try_cast("bigint"))


def _day_prefix_ok(t: Column) -> Column:
    """The first ten characters are yyyy-MM-dd in ASCII digits."""
    day = F.substring(t, 1, 10)
    return ((F.length(t) >= 10) & (F.substring(t, 5, 1) == "-") & (F.substring(t, 8, 1) == "-")
            & (F.translate(day, DIGITS, "") == "--"))


def to_report_date(c: Column | str, trimmed: bool = False) -> Column:
    """Calendar day written at the start of a timestamp text, or NULL.

    The trimmed text must start with yyyy-MM-dd followed by the end, a space
    or 'T' (DATE_PREFIX_PATTERN). The day is taken as written, with no
    time-zone shift; an impossible day such as 2031-02-30 gives NULL. Pass
    ``trimmed=True`` for text already trimmed.
    """
    t = _col(c) if trimmed else trim_space(c)
    after = F.substring(t, 11, 1)
    ok = _day_prefix_ok(t) & after.isin("", " ", "T")
    return F.when(ok, F.substring(t, 1, 10).try_cast("date"))


def to_report_ts(c: Column | str, trimmed: bool = False) -> Column:
    """Timestamp without zone from 'yyyy-MM-dd HH:mm:ss[.f]' (or with 'T'), else NULL.

    Accepts exactly TIMESTAMP_PATTERN; an impossible day or time gives NULL.
    Pass ``trimmed=True`` for text already trimmed.
    """
    t = _col(c) if trimmed else trim_space(c)
    clock = F.substring(t, 12, 8)
    rest = F.substr(t, F.lit(20))
    fraction_ok = (rest == "") | ((F.substring(rest, 1, 1) == ".") & (F.length(rest) >= 2)
                                  & _only(F.substr(rest, F.lit(2)), DIGITS))
    ok = (_day_prefix_ok(t) & F.substring(t, 11, 1).isin(" ", "T") & (F.length(clock) == 8)
          & (F.substring(t, 14, 1) == ":") & (F.substring(t, 17, 1) == ":")
          & (F.translate(clock, DIGITS, "") == "::") & fraction_ok
          & F.substring(t, 1, 10).try_cast("date").isNotNull())
    return F.when(ok, F.concat(F.substring(t, 1, 10), F.lit(" "), F.substr(t, F.lit(12)))
                  .try_cast("timestamp_ntz"))


def truncate_to_hour(c: Column | str) -> Column:
    """A timestamp without zone truncated to its hour, by its own wall-clock fields.

    ``date_trunc`` passes through the session time zone, which moves hours
    inside a daylight-saving gap; building the value from year, month, day
    and hour does not depend on any zone.
    """
    t = _col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def micros(c: Column | str) -> Column:
    """Microseconds of a timestamp without zone since the start of 1970, by its own wall-clock fields."""
    t = _col(c)
    seconds = F.unix_date(F.to_date(t)).cast("bigint") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def timestamp_of_micros(c: Column | str) -> Column:
    """The timestamp without zone that ``micros`` gives this number for."""
    days = F.floor(_col(c) / 86_400_000_000).cast("int")
    seconds = ((_col(c) - days.cast("bigint") * 86_400_000_000) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.date_from_unix_date(days).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def wrap_angle(c: Column | str) -> Column:
    """Reduces an angle modulo 360 when it is 361 or more; other values stay.

    360 and 360.5 stay, 361 becomes 1, 511 becomes 151 and 720.5 becomes 0.5;
    negative values are untouched.
    """
    x = _col(c)
    return F.when(x >= 361, x - F.lit(360.0) * F.floor(x / 360)).otherwise(x)


def line_fields(c: Column | str) -> Column:
    """Array of the maximal runs of non-white-space characters of a line."""
    return F.regexp_extract_all(_col(c), F.lit(FIELD_PATTERN), 0)


def first_field(c: Column | str) -> Column:
    """The first of ``line_fields``, without looking at the others."""
    return F.substring_index(F.translate(trim_space(c), WHITE_SPACE, " " * len(WHITE_SPACE)), " ", 1)


def token_term(c: Column | str) -> Column:
    """Term id of a vector token: its text before the first ':' (all of it if none)."""
    return F.substring_index(_col(c), ":", 1)


def token_terms(c: Column | str) -> Column:
    """``token_term`` of all fields of a line, in one pass over the line."""
    return F.regexp_extract_all(_col(c), F.lit(TERM_PATTERN), 1)


def token_weight(c: Column | str) -> Column:
    """Weight of a vector token: the decimal after the first ':'; missing or unreadable is 0."""
    tok = _col(c)
    colon = F.instr(tok, ":")
    after_first_colon = F.when(colon > 0, F.substr(tok, colon + 1))
    return F.coalesce(to_decimal(after_first_colon), F.lit(0.0))
