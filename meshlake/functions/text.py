"""String, time and identifier expressions shared by the operators.

All are built-in column expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# four ASCII separator controls U+001C..U+001F.  Spark's trim() removes only
# spaces, which would leave tabs and no-break spaces on names and texts.
_EDGE_WS = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (null stays null)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def is_blank(c: Column) -> Column:
    """True when the value is null or only white space."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def drop_leading_hashes(c: Column) -> Column:
    return F.regexp_replace(c, r"\A#+", "")


def sender_split(text: Column) -> tuple[Column, Column]:
    """Split channel text ``"Sender: body"`` at the first ``": "``.

    The sender loses its surrounding white space, the body is kept as is; text
    without the separator gives ``('', text)``.
    """
    t = F.coalesce(text, F.lit(""))
    parts = F.split(t, ": ", 2)
    has_sep = F.size(parts) == 2
    sender = F.when(has_sep, strip_ws(F.get(parts, 0))).otherwise(F.lit(""))
    body = F.when(has_sep, F.get(parts, 1)).otherwise(t)
    return sender, body


def to_millis(ts: Column) -> Column:
    """Cut a timestamp to whole milliseconds (the stored precision)."""
    return F.date_trunc("millisecond", ts)


def _fraction(ts: Column) -> Column:
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(micros == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def iso_utc(ts: Column, suffix: str = "+00:00") -> Column:
    """ISO-8601 text of a UTC timestamp: six fraction digits, none when zero.

    Needs a session in UTC (see ``meshlake.session.use_utc``).
    """
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), _fraction(ts), F.lit(suffix))


def python_float_text(v: Column) -> Column:
    """A double as text, with Python's spelling of NaN and infinities."""
    return (F.when(F.isnan(v), F.lit("nan"))
             .when(v == float("inf"), F.lit("inf"))
             .when(v == float("-inf"), F.lit("-inf"))
             .otherwise(v.cast("string")))


def uuid_hex(raw: Column) -> Column:
    """The 32 hex digits of a UUID text, or null when it is not a UUID.

    Accepts the forms a UUID parser takes: an optional ``urn:uuid:`` prefix,
    surrounding braces and hyphens anywhere.
    """
    s = F.replace(F.replace(raw, F.lit("urn:"), F.lit("")), F.lit("uuid:"), F.lit(""))
    s = F.regexp_replace(s, r"\A[{}]+|[{}]+\z", "")
    s = F.replace(s, F.lit("-"), F.lit(""))
    return F.when(s.rlike(r"\A[0-9a-fA-F]{32}\z"), F.lower(s))


def uuid_text(hex32: Column) -> Column:
    """Lower-case hyphenated 8-4-4-4-12 form of 32 hex digits."""
    return F.when(hex32.isNotNull(), F.concat_ws(
        "-", F.substring(hex32, 1, 8), F.substring(hex32, 9, 4), F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4), F.substring(hex32, 21, 12)))


def canonical_uuid(raw: Column) -> Column:
    """Canonical UUID text, or null when ``raw`` is not a UUID."""
    return uuid_text(uuid_hex(raw))


def derived_uuid(*parts: Column) -> Column:
    """A name-based UUID (version 5 layout) from the SHA-256 of the parts.

    The parts are joined with U+001F; pass times as epoch microseconds so the
    text does not depend on a time zone or a print format.  The same parts
    always give the same id, so a replayed request creates the same row
    instead of a second one.
    """
    h = F.sha2(F.concat_ws("\u001f", *[p.cast("string") for p in parts]), 256)
    variant = F.substring(F.lit("89ab"), F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4 + 1, 1)
    hex32 = F.concat(F.substring(h, 1, 12), F.lit("5"), F.substring(h, 14, 3), variant,
                     F.substring(h, 18, 15))
    return uuid_text(hex32)


def secret_hex_of(source: Column) -> Column:
    """First 16 bytes of the SHA-256 of the UTF-8 text, as 32 lower-case hex digits."""
    return F.substring(F.sha2(source, 256), 1, 32)


def bytes_hex(b: Column) -> Column:
    return F.lower(F.hex(b))


def all_zero_secret(hex_text: Column) -> Column:
    """True for null, empty or all-zero bytes given as hex digits."""
    return F.coalesce(hex_text.rlike(r"\A(00)*\z"), F.lit(True))


def all_zero_bytes(b: Column) -> Column:
    """True for null, empty or all-zero binary values."""
    return all_zero_secret(F.hex(b))
