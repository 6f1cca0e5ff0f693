"""Field extraction from stored web pages.

Pages are read as text, not parsed into a tree. One pass marks where tags begin and end: quoted attribute values may
hold anything, and comments, scripts and styles hold no tags. The marked page is split where an element of the wanted kind
begins, and each piece is cut at its end tag, if it has one. So missing ``<tbody>``
elements, unclosed tags and long bodies do not matter. All of this runs as column expressions, and
HTML never crosses a shuffle, since fields are extracted before any join. Only the short extracted
texts go to Python, in Arrow batches, where the standard library decodes character references.
"""

from __future__ import annotations

import html as character_references

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Python strips it, and what stands for a no-break space.
_WS = r"[\s\x{1C}-\x{1F}]"

# Characters that Unicode reserves for use inside a program mark where a tag begins and ends.
BEGIN, END = "\ufdd0", "\ufdd1"
# An attribute value: a quote only counts right after the equals sign.
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
# The rest of a tag, up to its end.
_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_MARKUP = rf"(?is)<!--.*?(?:--!?>|\z)|<(script|style)(?=[\s/>]){_REST}.*?(?:</\1(?=[\s/>])[^>]*+>|\z)|(<[a-z/!?]{_REST})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@F.pandas_udf(T.StringType())
def decoded_text(text: pd.Series) -> pd.Series:
    """Decode all character references, named and numeric, and trim white space."""
    return text.map(lambda t: character_references.unescape(t).strip(), na_action="ignore")


def marked(html: Column) -> Column:
    """The page with every tag between marks; of comments, scripts and styles only the marks are left."""
    return F.regexp_replace(F.translate(html, BEGIN + END, ""), _MARKUP, f"{BEGIN}$2{END}")


def _before_tag(text: Column, name: str) -> Column:
    """The part of a marked text before the first tag whose name, slash included, fits the pattern ``name``."""
    return F.get(F.split(text, rf"(?i){BEGIN}<{name}(?=[\s/>])", 2), F.lit(0))


def elements(html: Column | str, tag: str) -> Column:
    """Array of ``struct(attributes, inner)`` for the elements ``tag`` in document order.

    ``inner`` ends at the end tag, or where the next element of that kind begins; its tags are marked.
    """
    pieces = F.split(marked(_col(html)), rf"(?i){BEGIN}<{tag}(?=[\s/>])", -1)

    def parts(piece: Column) -> Column:
        end = F.instr(piece, END)
        return F.struct(
            F.substring(piece, F.lit(1), end - 2).alias("attributes"),
            _before_tag(F.substring(piece, end + 1, F.length(piece)), f"/{tag}").alias("inner"),
        )

    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), parts)


def attribute(attributes: Column, name: str) -> Column:
    """Value of the first attribute ``name`` as written (double-, single- or un-quoted); NULL if absent."""
    others = rf"(?:[\s/]*+(?!{name}(?:[\s/=]|\z))[^\s/][^\s/=]*+(?:\s*+=\s*+{_VALUE})?+)*+"
    pattern = rf"""(?is)\A{others}[\s/]*+{name}\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]*+))"""
    found = F.regexp_extract(attributes, pattern, 0) != ""
    return F.when(found, F.concat(*[F.regexp_extract(attributes, pattern, i) for i in (1, 2, 3)]))


def without_tags(inner: Column) -> Column:
    return F.regexp_replace(inner, f"{BEGIN}[^{END}]*+{END}", "")


def links_with_class(html: Column | str, css_class: str) -> Column:
    """Array of ``struct(href, link_text)`` for the ``<a>`` elements whose class attribute is exactly ``css_class``.

    ``link_text`` still holds character references; see :func:`decoded_text`.
    """
    picked = F.filter(elements(html, "a"), lambda a: attribute(a["attributes"], "class") == F.lit(css_class))
    return F.transform(
        picked,
        lambda a: F.struct(attribute(a["attributes"], "href").alias("href"), without_tags(a["inner"]).alias("link_text")),
    )


def span_text(html: Column | str, css_class: str) -> Column:
    """Text of the first ``<span>`` whose class attribute is exactly ``css_class``; NULL if none."""
    spans = F.filter(elements(html, "span"), lambda s: attribute(s["attributes"], "class") == F.lit(css_class))
    return decoded_text(without_tags(F.get(spans, F.lit(0))["inner"]))


def cell_after_label(html: Column | str, label: str) -> Column:
    """Text of the first ``<td>`` after the first ``<td>`` whose text is ``label``; NULL if none."""

    def text(cell: Column) -> Column:
        return without_tags(_before_tag(cell["inner"], "/t(?:r|able)"))

    def plain(cell: Column) -> Column:
        return F.regexp_replace(F.replace(cell, F.lit("&nbsp;"), F.lit(" ")), rf"(?U)^{_WS}++|(?<!{_WS}){_WS}++$", "")

    cells = F.transform(elements(html, "td"), text)
    # One pass keeps the first text that stands behind the label.
    start = F.struct(F.lit(False).alias("labelled"), F.lit(None).cast("string").alias("value"))
    found = F.aggregate(
        cells,
        start,
        lambda seen, cell: F.struct(
            (seen["labelled"] | (plain(cell) == F.lit(label))).alias("labelled"),
            F.when(seen["labelled"], F.coalesce(seen["value"], cell)).alias("value"),
        ),
    )
    return decoded_text(found["value"])


def url_id(url: Column | str, key: str = "cid") -> Column:
    """The 4 to 6 word characters right after ``?<key>=``; NULL with fewer than 4 or no key."""
    return F.nullif(F.regexp_extract(_col(url), rf"(?U)\?{key}=(\w{{4,6}})", 1), F.lit(""))
