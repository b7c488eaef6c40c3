"""Column expressions shared by the warehouse models.

Every function returns a native Spark column expression, so the work stays
inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Date layouts found in feed files: US date with a constant midnight clock,
#: or ISO dates. One layout per file, so both are tried on every value.
FEED_DATE_FORMATS = ("MM/dd/yyyy hh:mm:ss a", "yyyy-MM-dd")

#: Integer text: an optional sign followed by digits and nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

#: Victim sex codes kept by staging; anything else becomes UNKNOWN.
KNOWN_SEXES = ("M", "F", "X")
UNKNOWN = "UNKNOWN"

#: Layout of timestamps inside version ids of history tables.
VERSION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(moment: dt.date | dt.datetime | None) -> Column:
    """A literal timestamp without zone, the same whatever zone this process runs in."""
    return F.lit(None if moment is None else str(moment)).cast("timestamp_ntz")


def parse_feed_date(c: Column | str) -> Column:
    """Read feed date text in either layout; null when it fits neither.

    Only the US layout contains '/', so each value goes straight to the one
    layout it can fit; a parse that fails costs far more than the test.
    """
    c = _col(c)
    us, iso = FEED_DATE_FORMATS
    return F.when(c.contains("/"), F.try_to_date(c, us)).otherwise(F.try_to_date(c, iso))


def parse_integer_text(c: Column | str, dtype: str = "int") -> Column:
    """Integer text to a number; null for null, non-integer or out-of-range text."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(dtype))


def is_valid_hhmm(t: Column | str) -> Column:
    """True when an integer HHMM clock time has hour <= 23 and minute <= 59."""
    t = _col(t)
    return t.between(0, 2359) & ((t % 100) <= 59)


def hhmm_to_time(t: Column | str) -> Column:
    """Integer HHMM to 'HH:mm:ss' text: 845 is '08:45:00', 5 is '00:05:00'.

    An hour over 23 or a minute over 59 fails the job; null stays null.
    """
    t = _col(t)
    text = F.format_string("%02d:%02d:00", (t / 100).cast("int"), t % 100)
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(is_valid_hhmm(t), text)
            .otherwise(F.raise_error(F.concat(F.lit("time_occ is not a clock time: "),
                                              t.cast("string")))))


def clean_code(c: Column | str) -> Column:
    """Trim and upper-case a code."""
    return F.upper(F.trim(_col(c)))


def normalize_category(c: Column | str, allowed=KNOWN_SEXES, default: str = UNKNOWN) -> Column:
    """Trim and upper-case; anything outside `allowed`, null included, becomes `default`."""
    v = clean_code(c)
    return F.when(v.isin(*allowed), v).otherwise(F.lit(default))


def surrogate_key(cols, separator: str = "-", null_token: str = "") -> Column:
    """md5 of the columns' text joined by `separator`; null becomes `null_token`.

    Integers render in plain decimal and dates as yyyy-MM-dd. Doubles are not
    hashed, as their text differs between engines.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_token)) for c in cols]
    return F.md5(F.concat_ws(separator, *parts))


def date_key(d: Column | str) -> Column:
    """A date as the integer YYYYMMDD."""
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def weekday_sunday0(d: Column | str) -> Column:
    """Weekday counted from Sunday = 0 to Saturday = 6."""
    return F.dayofweek(_col(d)) - 1


def version_time_text(ts: Column | str) -> Column:
    """A timestamp as text with microseconds, the layout used in version ids."""
    return F.date_format(_col(ts), VERSION_TIME_FORMAT)


# ---------------------------------------------------------------------------
# Portable helpers whose meaning differs between engines. Each follows the
# behaviour a warehouse user expects from the SQL helper of the same name.
# ---------------------------------------------------------------------------

def concat_strict(*cols) -> Column:
    """Concatenation where any null gives null."""
    return F.concat(*[_col(c) for c in cols])


def hash_text(c: Column | str) -> Column:
    """md5 of the value's text; null stays null."""
    return F.md5(_col(c).cast("string"))


def text_length(c: Column | str) -> Column:
    """Number of characters."""
    return F.length(_col(c))


def position_of(substring: Column | str, string: Column | str) -> Column:
    """1-based index of `substring` in `string`; 0 when absent.

    `substring` is literal text when given as a str.
    """
    sub = F.lit(substring) if isinstance(substring, str) else substring
    return F.position(sub, _col(string))


def replace_text(c: Column | str, old: str, new: str) -> Column:
    """Replace every literal occurrence of `old`."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def right_chars(c: Column | str, n: int) -> Column:
    """Last n characters; a negative n drops that many from the front."""
    c = _col(c)
    if n >= 0:
        return F.right(c, F.lit(n))
    return F.substring(c, 1 - n, 2147483647)


def split_part_text(c: Column | str, delimiter: str, n: int) -> Column:
    """1-based field of `c` split on `delimiter`; negative n counts from the end."""
    return F.split_part(_col(c), F.lit(delimiter), F.lit(n))


def safe_cast(c: Column | str, dtype: str) -> Column:
    """Cast that gives null instead of failing."""
    return _col(c).try_cast(dtype)


def bool_to_text(c: Column | str) -> Column:
    """'true', 'false' or null."""
    return _col(c).cast("boolean").cast("string")


def make_date_from_parts(year, month, day) -> Column:
    """Date from parts; invalid parts fail the job."""
    return F.make_date(_col(year), _col(month), _col(day))


_TRUNC_UNITS = {"day": "DAY", "week": "WEEK", "month": "MONTH", "quarter": "QUARTER",
                "year": "YEAR", "hour": "HOUR", "minute": "MINUTE", "second": "SECOND"}


def truncate_to(datepart: str, c: Column | str) -> Column:
    """Start of the period as a timestamp without zone; weeks start on Monday."""
    return F.date_trunc(_TRUNC_UNITS[datepart.lower()], _col(c)).cast("timestamp_ntz")


def add_periods(datepart: str, n: int, c: Column | str) -> Column:
    """Add n periods, clamping to the month's end, as a timestamp without zone."""
    return F.timestamp_add(datepart.upper(), F.lit(n), _col(c).cast("timestamp_ntz")).cast("timestamp_ntz")


def periods_between(first: Column | str, second: Column | str, datepart: str) -> Column:
    """Number of period boundaries crossed going from `first` to `second`."""
    return F.timestamp_diff(datepart.upper(), truncate_to(datepart, first), truncate_to(datepart, second))


def last_day_of(c: Column | str, datepart: str = "month") -> Column:
    """Last date of the period holding `c`."""
    start = truncate_to(datepart, c)
    return F.date_sub(add_periods(datepart, 1, start).cast("date"), 1)


def typed_array(values=(), dtype: str = "int") -> Column:
    """An array of literals; the empty array is typed (integer by default)."""
    return F.array(*[F.lit(v) for v in values]).cast(f"array<{dtype}>")


def array_append_value(arr: Column | str, element: Column | str, dtype: str = "int") -> Column:
    """Append an element; a null array counts as empty."""
    return F.array_append(F.coalesce(_col(arr), typed_array((), dtype)), _col(element))


def array_concat_arrays(a: Column | str, b: Column | str) -> Column:
    """Join two arrays; a null side is ignored."""
    a, b = _col(a), _col(b)
    return F.coalesce(F.concat(a, b), a, b)
