"""Column expressions for tokens, timestamps and the record text forms.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: str | Column) -> Column:
    """Tokens of a line split on the space U+0020 only.

    Empty tokens inside and at the start are kept, empty tokens at the end are
    dropped; a line of spaces gives no token and the empty line one empty token.
    Tabs, carriage returns, punctuation, case and Unicode forms stay as they are.
    ``rtrim`` strips only U+0020, and ``split`` then keeps the inner empties.
    """
    line = _col(line)
    trimmed = F.rtrim(line)
    return (F.when((line != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def ms_text(ms: str | Column) -> Column:
    """UTC text of an epoch-millisecond instant as ``yyyy-MM-dd HH:mm:ss.f``.

    The fraction keeps the milliseconds with trailing zeros removed and at least
    one digit (``00:00:05.0``, ``00:00:03.5``, ``00:00:01.234``), as a JDBC
    timestamp prints. Pure integer arithmetic, so the session time zone plays no
    part. Null stays null.
    """
    ms = _col(ms).cast("bigint")
    day = F.floor(ms / F.lit(MS_PER_DAY)).cast("int")
    in_day = F.pmod(ms, F.lit(MS_PER_DAY))
    date = F.date_add(F.lit("1970-01-01").cast("date"), day).cast("string")
    hours = F.floor(in_day / F.lit(3_600_000))
    minutes = F.pmod(F.floor(in_day / F.lit(60_000)), F.lit(60))
    seconds = F.pmod(F.floor(in_day / F.lit(1000)), F.lit(60))
    millis = F.pmod(in_day, F.lit(1000))
    fraction = (F.when(millis % 100 == 0, (millis / 100).cast("int").cast("string"))
                .when(millis % 10 == 0, F.lpad((millis / 10).cast("int").cast("string"), 2, "0"))
                .otherwise(F.lpad(millis.cast("string"), 3, "0")))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")
    text = F.concat(date, F.lit(" "), two(hours), F.lit(":"), two(minutes), F.lit(":"),
                    two(seconds), F.lit("."), fraction)
    return F.when(ms.isNull(), F.lit(None).cast("string")).otherwise(text)


def null_text(c: str | Column) -> Column:
    """The value as text, with null rendered as ``null`` the way string concatenation does."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def event_text(user: str | Column, url: str | Column, ts_ms: str | Column) -> Column:
    """The click record's text form: ``Event{user=U, url=L, timestamp=T}``."""
    return F.concat(F.lit("Event{user="), null_text(user), F.lit(", url="), null_text(url),
                    F.lit(", timestamp="), null_text(ms_text(ts_ms)), F.lit("}"))


def url_count_text(url: str | Column, count: str | Column,
                   window_start: str | Column, window_end: str | Column) -> Column:
    """The windowed count record's text form:
    ``UrlViewCount{url='L', count=N, windowStart=T, windowEnd=T}``."""
    return F.concat(F.lit("UrlViewCount{url='"), null_text(url), F.lit("', count="),
                    null_text(count), F.lit(", windowStart="), null_text(ms_text(window_start)),
                    F.lit(", windowEnd="), null_text(ms_text(window_end)), F.lit("}"))
