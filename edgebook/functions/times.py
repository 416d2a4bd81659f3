"""Time parsing and display.

Ledger and feed times are ISO text in three forms: ending in ``Z``, ending in
``+00:00``, or without an offset (deposits write local ISO text). All three
are read as UTC. Some consumers accept only the first two forms, which is
what :func:`has_utc_offset` tells apart. Junk text (``TBD``, ``""``,
``soon``, ``20.03.2026 12:00``) parses to null.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time text as written by the feeds and the ledger writers.
_ISO_BODY = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
_WITH_OFFSET = _ISO_BODY + r"(Z|\+00:00)$"
_WITHOUT_OFFSET = _ISO_BODY + r"$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_utc_offset(text: Column | str) -> Column:
    """True when the text is ISO ending in Z or +00:00; false otherwise, never null."""
    return F.coalesce(_col(text).rlike(_WITH_OFFSET), F.lit(False))


def is_offsetless_iso(text: Column | str) -> Column:
    return F.coalesce(_col(text).rlike(_WITHOUT_OFFSET), F.lit(False))


def parse_iso_utc(text: Column | str, require_offset: bool = False) -> Column:
    """Parse ISO text as a UTC timestamp; null for other text.

    With ``require_offset`` only the Z and +00:00 forms are accepted.
    """
    t = _col(text)
    accepted = has_utc_offset(t) if require_offset else (has_utc_offset(t) | is_offsetless_iso(t))
    body = F.regexp_replace(t, r"(Z|\+00:00)$", "")
    return F.when(accepted, F.concat(body, F.lit("Z")).try_cast("timestamp"))


def time_has_offset(text: Column | str) -> Column:
    """True for the Z and +00:00 forms, false for offset-less ISO text, null otherwise."""
    t = _col(text)
    return F.when(has_utc_offset(t), F.lit(True)).when(is_offsetless_iso(t), F.lit(False))


def utc(as_of: datetime) -> datetime:
    """Read a naive datetime as UTC."""
    return as_of if as_of.tzinfo is not None else as_of.replace(tzinfo=timezone.utc)


def ts_literal(as_of: datetime) -> Column:
    """A timestamp literal for an aware datetime, or a naive one read as UTC."""
    return F.lit(utc(as_of).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def sync_text(ts: Column) -> Column:
    """Snapshot stamp text, dd.MM.yyyy HH:mm, in the session time zone (UTC)."""
    return F.date_format(ts, "dd.MM.yyyy HH:mm")


def _micros_suffix(ts: Column) -> Column:
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))


def iso_offsetless(ts: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss, plus .ffffff when the microseconds are non-zero."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), _micros_suffix(ts))


def iso_utc_offset(ts: Column) -> Column:
    """As :func:`iso_offsetless`, followed by +00:00."""
    return F.concat(iso_offsetless(ts), F.lit("+00:00"))
