"""URL lists that change over time, applied to web captures as they stood when each page was fetched.

A list is kept as dated changes: an entry is added, removed, perhaps added again. The changes of an entry become
validity intervals, and each capture is joined as of its fetch time with the entries that cover its URL. So a page isn't judged by an entry that came
later, or that had been taken off before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``(entry, valid_from, valid_until)`` from ``changes(entry, action, changed_at)``.

    ``action`` is ``add`` or ``remove``. An interval includes its begin but not its end, which is null while the entry is still listed. Repeated additions
    continue an interval. Of changes at the same time, a removal comes first. Changes with nulls are ignored.
    """
    known = changes.select(F.lower(F.btrim("entry")).alias("entry"), F.lower("action").alias("action"), "changed_at")
    known = known.dropna().filter(F.col("action").isin("add", "remove")).distinct()
    in_order = Window.partitionBy("entry").orderBy("changed_at", F.desc("action"))
    # Only turns from off the list to on it, and back, bound an interval.
    turns = known.withColumn("before", F.coalesce(F.lag("action").over(in_order), F.lit("remove"))).filter("before != action")
    until = turns.withColumn("valid_until", F.lead("changed_at").over(in_order)).filter("action = 'add'")
    return until.filter("valid_until is null or valid_until > changed_at").select("entry", F.col("changed_at").alias("valid_from"), "valid_until")


def _parts(url: Column) -> tuple[Column, Column]:
    """Host labels and path segments of a URL; the port, query and fragment don't count."""
    rest = F.regexp_replace(F.lower(F.btrim(url)), r"^[a-z][a-z0-9+.-]*://|^//", "")
    place = F.regexp_extract(rest, r"^([^?#]*)", 1)
    host = F.regexp_replace(F.regexp_extract(place, r"^(?:[^/@]*@)?([^/:]*)", 1), r"\.$", "")
    path = F.array_remove(F.split(F.regexp_extract(place, r"^[^/]*(/.*)?$", 1), "/"), "")
    return F.split(host, r"\."), path


def match_lists(captures: DataFrame, changes: DataFrame, url_column: str = "url", time_column: str = "fetched_at") -> DataFrame:
    """``captures`` with ``listed`` (boolean) and ``entries`` (sorted array) of the list entries active at fetch time.

    An entry is a domain, which covers its subdomains, or a host with the first segments of a path, as ``example.com/ads``. A capture
    with a null URL or time matches nothing. Rows keep their columns; earlier ones named ``listed`` or ``entries`` are replaced.
    """
    intervals = validity_intervals(changes)
    history = intervals.groupBy("entry").agg(F.collect_list(F.struct("valid_from", "valid_until")).alias("history"))
    depth = intervals.agg(F.max(F.size(F.split("entry", "/")))).first()[0] or 1

    # A URL repeats, and a host even more so: each is matched with the list once, whatever the number of its captures.
    urls = captures.select(F.col(url_column).alias("url")).dropna().distinct()
    labels, path = _parts(F.col("url"))
    split = urls.select("url", labels.alias("labels"), F.slice(path, 1, depth).alias("path"))
    size = F.size("labels")
    suffixes = F.transform(F.sequence(F.lit(1), size), lambda i: F.array_join(F.slice("labels", i, size), "."))
    prefixes = F.transform(F.sequence(F.lit(0), F.size("path")), lambda i: F.array_join(F.slice("path", 1, i), "/"))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.when(p == "", s).otherwise(F.concat_ws("/", s, p)))))
    found = split.select("url", F.explode(F.array_distinct(keys)).alias("entry")).join(history, "entry")
    found = found.groupBy("url").agg(F.collect_list(F.struct("entry", "history")).alias("entries that fit"))

    time = F.col(time_column)
    active = F.filter(
        "entries that fit",
        lambda c: F.exists(c["history"], lambda h: (h["valid_from"] <= time) & (h["valid_until"].isNull() | (time < h["valid_until"]))),
    )
    kept = [c for c in captures.columns if c not in ("listed", "entries")]
    joined = captures.join(found.select(F.col("url").alias("url of list"), "entries that fit"), F.col(url_column) == F.col("url of list"), "left")
    entries = F.array_sort(F.transform(F.coalesce(active, F.array()), lambda c: c["entry"]))
    return joined.select(*[F.col(f"`{c}`") for c in kept], (F.size(entries) > 0).alias("listed"), entries.alias("entries"))
