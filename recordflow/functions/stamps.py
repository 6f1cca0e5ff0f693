"""Export file names: stamps, districts and archive periods.

Landed exports are named ``<prefix>_<yyyyddMM_HHmmss>.csv`` where the day comes
before the month and the hour is padded with a space (``20201109_ 71300`` is
2020-09-11 07:13:00). Such stamps do not sort by time as text, so every ordering
of exports goes through :func:`file_stamp`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "yyyyddMM_HHmmss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stamp_text(path: Column | str) -> Column:
    """The 15 characters before ``.csv`` with the space padding read as ``0``."""
    return F.translate(F.regexp_extract(_col(path), r"(.{15})\.csv$", 1), " ", "0")


def file_stamp(path: Column | str) -> Column:
    """Export time of a landed file, as a timestamp; NULL when the name has no stamp."""
    return F.try_to_timestamp(F.nullif(stamp_text(path), F.lit("")), F.lit(STAMP_FORMAT))


def file_date(path: Column | str) -> Column:
    """Calendar date of the file's export stamp."""
    return F.to_date(file_stamp(path))


def district(path: Column | str, prefix: str = "appdata") -> Column:
    """The district code: the text between ``<prefix>_`` and the next ``_`` (``finaid`` for award exports)."""
    return F.nullif(F.regexp_extract(_col(path), rf"{prefix}_([^_/]*)_", 1), F.lit(""))


def parent_dir(path: Column | str) -> Column:
    """Name of the directory that holds the file."""
    return F.regexp_extract(_col(path), r"([^/]*)/[^/]*$", 1)


def archive_period(path: Column | str) -> Column:
    """Period of an archived export: the last 7 characters of its parent directory (``YYYY-MM``)."""
    parent = parent_dir(path)
    return F.when(F.length(parent) >= 7, F.substring(parent, -7, 7))


def period_start(period: Column | str) -> Column:
    """First day of a ``YYYY-MM`` period."""
    return F.try_to_date(F.concat(_col(period), F.lit("-01")), "yyyy-MM-dd")


def under_metadata_folder(path: Column | str, suffix: str = "_MACOSX") -> Column:
    """True when some directory component of the path ends with ``suffix``."""
    return _col(path).rlike(rf"(^|/)[^/]*{suffix}/")
