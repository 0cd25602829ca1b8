"""Time handling that does not depend on the session time zone.

Poll times are UTC wall-clock values held as ``TIMESTAMP_NTZ``.  Message and
file times arrive as instants (``TIMESTAMP``); they are turned into UTC
wall-clock values through epoch microseconds, never through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# ISO text with a 'T', as the producer writes poll times; fraction optional.
ISO_T_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# The same with a space, as the warehouse copy renders times.
SPACE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# A fetch time inside a landed file name: YYYYMMDDTHHMMSSZ.
FILE_NAME_TIME = r"(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_iso_time(text: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]`` to TIMESTAMP_NTZ; anything else NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_T_PATTERN), t.try_cast("timestamp_ntz"))


def parse_text_time(text: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]`` to TIMESTAMP_NTZ; 'NaT' or other text NULL."""
    t = _col(text)
    return F.when(t.rlike(SPACE_PATTERN), t.try_cast("timestamp_ntz"))


def ntz_text(ts: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` plus the fraction without trailing zeros."""
    return _col(ts).cast("string")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(ts))


def utc_wall_clock(instant: Column | str) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), _epoch())


def iso_text(ts: Column | str) -> Column:
    """UTC wall-clock time as ``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` when non-zero."""
    t = _col(ts)
    micros = F.pmod(epoch_micros(t), F.lit(1_000_000))
    base = F.regexp_replace(F.substring(t.cast("string"), 1, 19), " ", "T")
    return F.when(
        micros == 0, base
    ).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def utc_hour(ts: Column | str) -> Column:
    """Hour 0-23 of a UTC wall-clock time."""
    return F.hour(_col(ts)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a UTC wall-clock time."""
    return _col(ts).cast("date")


def time_from_file_name(path: Column | str) -> Column:
    """The ``YYYYMMDDTHHMMSSZ`` fetch time in a file's name, as TIMESTAMP_NTZ, else NULL."""
    name = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    found = F.regexp_extract(name, FILE_NAME_TIME, 0)
    text = F.regexp_replace(found, FILE_NAME_TIME, "$1-$2-$3 $4:$5:$6")
    return F.when(found != "", text.try_cast("timestamp_ntz"))
