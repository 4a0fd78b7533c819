"""Run identity from file names, and time-zone-free epoch conversions.

A run file is named ``<start epoch seconds>.run``.  All conversions below are
plain arithmetic on the epoch value, so they give UTC wall-clock results
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_SUFFIX = ".run"
# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the range
# of representable calendar dates.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def file_stem(file) -> Column:
    """The file name with every ``.run`` removed."""
    return F.replace(_c(file), F.lit(RUN_SUFFIX), F.lit(""))


def stem_seconds(file) -> Column:
    """Epoch seconds named by the file, or NULL when the stem is not an
    optional sign plus ASCII digits, or lies outside years 1-9999."""
    stem = file_stem(file)
    seconds = stem.try_cast("bigint")
    valid = (stem.rlike(r"^[+-]?[0-9]+\z")
             & seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS))
    return F.when(valid, seconds)


def epoch_to_ntz(seconds) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ of epoch seconds."""
    return F.timestamp_add("SECOND", _c(seconds),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_to_timestamp(seconds) -> Column:
    """The instant (TIMESTAMP) of epoch seconds."""
    return F.timestamp_seconds(_c(seconds))


def epoch_to_date(seconds) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_c(seconds) / F.lit(86400)).cast("int"))


def timestamp_to_utc_date(ts) -> Column:
    """UTC calendar date of a TIMESTAMP instant."""
    return epoch_to_date(F.unix_seconds(_c(ts)))


def utc_month_start(seconds) -> Column:
    return F.trunc(epoch_to_date(seconds), "month")


def iso_week_monday(day) -> Column:
    """The Monday that starts the ISO week of a date."""
    d = _c(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))
