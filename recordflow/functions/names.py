"""Award names as typed by counsellors: leading codes, cleaned labels, search text.

A raw name may start with a 3- or 4-digit code (or a year), may carry leading
tabs, runs of spaces, dashes and underscores. The code is read from the raw
name, before any stripping, so leading white space means "no code"; the label
is built after stripping. Digits and white space are Unicode-aware.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"
_LEADING_CODE = r"(?U)^\d{3,4}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(_col(c), _STRIP, "")


def leading_code(name: Column | str) -> Column:
    """The 3 or 4 leading digits of the raw name (4 when there are more); NULL otherwise."""
    return F.regexp_substr(_col(name), F.lit(_LEADING_CODE))


def clean_label(name: Column | str) -> Column:
    """Strip, drop a leading 3-4 digit code, turn '-' and '_' into spaces, squeeze spaces, strip."""
    label = strip_ws(name)
    label = F.regexp_replace(label, _LEADING_CODE, "")
    label = F.regexp_replace(label, r"[-_]", " ")
    label = F.regexp_replace(label, r" {2,}", " ")
    return strip_ws(label)


def search_text(label: Column | str, categories: Column | str) -> Column:
    """Label, a space and the category (NULL as ''), stripped and lower-cased; NULL label gives NULL."""
    joined = F.concat(_col(label), F.lit(" "), F.coalesce(_col(categories), F.lit("")))
    return F.lower(strip_ws(joined))
