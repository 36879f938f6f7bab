"""Parsing of the feed's text times into wall-clock values.

All times are local wall-clock values held as TIMESTAMP_NTZ or as text, so nothing
depends on the session time zone.  Patterns are anchored with ``\\z`` (end of input)
and use ASCII digit classes, so only the padded forms the poller writes are read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from busdrift.config import LOCAL_OFFSET_MINUTES
from busdrift.functions.rounding import seconds_between

# ISO date-time with an optional fraction and an optional Z or +-HH:MM zone.
ISO_DATETIME = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})"
                r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z")
# Landed file base name: YYYY-MM-DD_HH-MM-SS.json
FILE_NAME_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})-([0-9]{2})-([0-9]{2})\.json\z"
# Timetable time: four digits HHMM, surrounding white space allowed.
HHMM = r"^\s*([0-9]{2})([0-9]{2})\s*\z"


def _valid_text(text: Column) -> Column:
    """``text`` ('YYYY-MM-DD HH:MM:SS') if it is a real calendar time, else NULL."""
    return F.when(text.try_cast("timestamp_ntz").isNotNull(), text)


def envelope_time_text(ingestion_timestamp: Column) -> Column:
    """Envelope time as 'YYYY-MM-DD HH:MM:SS', keeping its wall-clock seconds.

    A fraction and a zone are dropped, not converted.  Anything else gives NULL.
    """
    text = F.when(
        ingestion_timestamp.rlike(ISO_DATETIME),
        F.concat(F.regexp_extract(ingestion_timestamp, ISO_DATETIME, 1), F.lit(" "),
                 F.regexp_extract(ingestion_timestamp, ISO_DATETIME, 2)))
    return _valid_text(text)


def base_name(path: Column) -> Column:
    """Part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def file_name_time_text(source_file: Column) -> Column:
    """Poll time from a landed file name 'YYYY-MM-DD_HH-MM-SS.json', else NULL."""
    name = base_name(source_file)
    text = F.when(
        name.rlike(FILE_NAME_TIME),
        F.concat(F.regexp_extract(name, FILE_NAME_TIME, 1), F.lit(" "),
                 F.regexp_extract(name, FILE_NAME_TIME, 2), F.lit(":"),
                 F.regexp_extract(name, FILE_NAME_TIME, 3), F.lit(":"),
                 F.regexp_extract(name, FILE_NAME_TIME, 4)))
    return _valid_text(text)


def timestamp_text(ts: Column) -> Column:
    """TIMESTAMP_NTZ -> 'YYYY-MM-DD HH:MM:SS', cut to whole seconds."""
    return F.substring(ts.cast("string"), 1, 19)


def resolve_poll_time(ingestion_timestamp: Column, source_file: Column,
                      fallback: Column) -> tuple[Column, Column]:
    """Poll time text and the rule that gave it.

    The envelope time wins, then the file name, then ``fallback`` (a TIMESTAMP_NTZ).
    Returns ``(fetch_timestamp, time_source)``.
    """
    env = envelope_time_text(ingestion_timestamp)
    name = file_name_time_text(source_file)
    fetch_timestamp = F.coalesce(env, name, timestamp_text(fallback))
    time_source = (F.when(env.isNotNull(), "envelope")
                   .when(name.isNotNull(), "file_name").otherwise("as_of"))
    return fetch_timestamp, time_source


def wall_seconds(text: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of the wall-clock time at the start of ``text``
    ('YYYY-MM-DD?HH:MM:SS...'), or NULL if it is not a real calendar time.

    Plain substrings and a date cast keep this cheap; callers check the layout first.
    """
    day = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    hh = F.substring(text, 12, 2).try_cast("int")
    mm = F.substring(text, 15, 2).try_cast("int")
    ss = F.substring(text, 18, 2).try_cast("int")
    return F.when((hh <= 23) & (mm <= 59) & (ss <= 59), day * 86400 + hh * 3600 + mm * 60 + ss)


def eta_local_offset_seconds(eta: Column) -> Column:
    """Seconds to add to a readable ETA's wall clock to reach local time, else NULL.

    Zoned values (Z or +-HH:MM) are converted to the local offset; zone-less values
    are already local.
    """
    local = LOCAL_OFFSET_MINUTES
    zone = F.translate(F.substring(eta, -6, 6), ":", "").try_cast("int")  # +-HHMM
    minutes = zone - F.call_function("div", zone, F.lit(100)) * 40
    return F.when(eta.rlike(ISO_DATETIME),
                  F.when(eta.endswith(f"+{local // 60:02d}:{local % 60:02d}"), 0)
                  .when(eta.endswith("Z"), local * 60)
                  .when(F.substring(eta, -6, 1).isin("+", "-"),
                        F.when((F.abs(zone) < 2400) & (F.abs(zone % 100) < 60), (F.lit(local) - minutes) * 60))
                  .otherwise(0))


def eta_seconds_after(eta: Column, poll: Column) -> Column:
    """Whole seconds from the poll time (TIMESTAMP_NTZ or 'YYYY-MM-DD HH:MM:SS') to the
    ETA in local time; NULL if the ETA is unreadable.

    Every part of the texts is named once: this runs for each slot of each service, and
    the JVM does not compile the code of expressions that are too long.
    """
    wall = F.substring(eta, 1, 19).try_cast("timestamp_ntz")
    return seconds_between(wall, poll.try_cast("timestamp_ntz")) + eta_local_offset_seconds(eta)


def eta_wall_time(eta: Column) -> Column:
    """Wall-clock part of a readable ETA as TIMESTAMP_NTZ (fraction dropped), else NULL."""
    text = F.when(eta.rlike(ISO_DATETIME) & wall_seconds(eta).isNotNull(),
                  F.concat(F.substring(eta, 1, 10), F.lit(" "), F.substring(eta, 12, 8)))
    return text.try_cast("timestamp_ntz")


def eta_local_time(eta: Column) -> Column:
    """Readable ETA in local wall-clock time (TIMESTAMP_NTZ), else NULL."""
    return eta_wall_time(eta) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), eta_local_offset_seconds(eta).cast("decimal(18,6)"))


def eta_form(eta: Column) -> Column:
    """Spelling of an ETA: offset, utc, local_fraction, local or invalid."""
    readable = wall_seconds(eta).isNotNull() & eta_local_offset_seconds(eta).isNotNull()
    tail = F.substring(eta, -6, 6)
    return (F.when(~F.coalesce(readable, F.lit(False)), "invalid")
            .when(eta.endswith("Z"), "utc")
            .when(F.substring(tail, 1, 1).isin("+", "-"), "offset")
            .when(F.substring(eta, 20, 1) == ".", "local_fraction")
            .otherwise("local"))


def hhmm_minutes(value: Column) -> Column:
    """Timetable 'HHMM' -> minutes after midnight, or NULL.

    Surrounding white space is allowed; exactly four ASCII digits with HH <= 23 and
    MM <= 59 are required ('0000' is valid; '2400', '530' and '-' are not).
    """
    hh = F.regexp_extract(value, HHMM, 1).try_cast("int")
    mm = F.regexp_extract(value, HHMM, 2).try_cast("int")
    return F.when(value.rlike(HHMM) & (hh <= 23) & (mm <= 59),
                  (hh * 60 + mm).cast("long"))
