"""Keyword rules that label an award from its search text.

A rule set is a list of ``(token, kind, label)``. ``kind`` says how the token
matches the lower-case search text:

* ``anywhere`` - as a substring (so ``pell`` also hits ``spelling``);
* ``word``     - with a word boundary on both sides;
* ``prefix``   - with a word boundary on the left only;
* ``pattern``  - the token is a regular expression matched anywhere.

Letters, digits and underscore of any script are word characters. The match
that starts leftmost in the text wins - not the first rule listed - and its
label is returned; a label of ``None`` returns the matched text itself. No
match, or NULL text, gives NULL. All of this runs as one JVM regular
expression plus one map lookup per rule set.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, str, "str | None"]

# Primary aid type rules.
PRIMARY_RULES: list[Rule] = [
    ("scholarship", "anywhere", "Scholarship"),
    ("national merit", "anywhere", "Scholarship"),
    ("schoalrship", "anywhere", "Scholarship"),
    ("sholarship", "anywhere", "Scholarship"),
    ("schloarship", "anywhere", "Scholarship"),
    ("scholarsip", "anywhere", "Scholarship"),
    ("scholarsshipi", "anywhere", "Scholarship"),
    ("grant", "anywhere", "Grant"),
    ("pell", "anywhere", "Grant"),
    ("seog", "word", "Grant"),
    ("teog", "word", "Grant"),
    ("tpeg", "word", "Grant"),
    ("teg", "word", "Grant"),
    ("fseog", "word", "Grant"),
    ("teach", "word", "Grant"),
    ("loan", "anywhere", "Loan"),
    ("sub", "word", "Loan"),
    ("perkins", "word", "Loan"),
    ("parent", "word", "Loan"),
    ("subsid", "prefix", "Loan"),
    ("unsubsid", "prefix", "Loan"),
    ("workstudy", "anywhere", "Work Study"),
    ("work study", "anywhere", "Work Study"),
    ("work_study", "anywhere", "Work Study"),
    ("efc", "anywhere", "EFC"),
    (r"work.study", "pattern", None),
    ("sar", "word", None),
]

# Aid programme (sub type) rules.
SUBTYPE_RULES: list[Rule] = [
    ("sub", "word", "Subsidized"),
    ("subsid", "prefix", "Subsidized"),
    ("unsub", "word", "Unsubsidized"),
    ("unsubsid", "prefix", "Unsubsidized"),
    ("perkins", "word", "Perkins"),
    ("parent", "word", "Parent Plus"),
    ("hazlewood", "word", "Hazlewood Act"),
    ("teg", "word", "TEG"),
    ("tpeg", "word", "TPEG"),
    ("seog", "word", "FSEOG"),
    ("fseog", "word", "FSEOG"),
    ("teog", "word", "TEOG"),
    ("teach", "word", "TEACH"),
    ("pell", "word", "Pell"),
    ("national merit", "anywhere", "National Merit"),
    ("sar", "word", "SAR"),
]

# Funding source rules.
SOURCE_RULES: list[Rule] = [
    ("fed", "anywhere", "Federal"),
    ("pell", "anywhere", "Federal"),
    ("loanf", "anywhere", "Federal"),
    ("grantf", "anywhere", "Federal"),
    ("stategrant", "anywhere", "State"),
    ("state grants", "anywhere", "State"),
    ("teg", "anywhere", "State"),
    ("tpeg", "anywhere", "State"),
    ("private", "anywhere", "Private/Alternative"),
    ("institutional", "anywhere", "Institutional"),
    ("granti", "anywhere", "Institutional"),
]

# Word characters: letters, digits and underscore of any script.
_WORD = r"[\p{L}\p{N}_]"
_BEFORE = rf"(?<!{_WORD})"
_AFTER = rf"(?!{_WORD})"


def rule_pattern(rules: Sequence[Rule]) -> str:
    """One alternation that finds the leftmost token of any rule."""
    parts = []
    for token, kind, _ in rules:
        if kind == "pattern":
            parts.append(token)
            continue
        lit = re.escape(token).replace(r"\ ", " ")
        if kind == "anywhere":
            parts.append(lit)
        elif kind == "word":
            parts.append(_BEFORE + lit + _AFTER)
        elif kind == "prefix":
            parts.append(_BEFORE + lit)
        else:
            raise ValueError(f"unknown rule kind {kind!r} for {token!r}")
    # (?s): '.' in a pattern token also matches a line break.
    return "(?s)(?:" + "|".join(parts) + ")"


def first_keyword(text: Column | str, rules: Sequence[Rule]) -> Column:
    """The leftmost matching token text, or NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_substr(c, F.lit(rule_pattern(rules)))


def recode(col: Column, mapping: dict[str, str]) -> Column:
    """Map whole values through ``mapping``; unmapped values pass through."""
    if not mapping:
        return col
    lookup = F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])
    return F.coalesce(F.try_element_at(lookup, col), col)


def classify(text: Column | str, rules: Sequence[Rule]) -> Column:
    """Label of the leftmost matching token, by the rule set."""
    mapping = {token: label for token, kind, label in rules if label is not None and kind != "pattern"}
    # Tokens matched through a pattern keep their text unless it spells a listed token.
    return recode(first_keyword(text, rules), mapping)


def classify_primary(text: Column | str) -> Column:
    return classify(text, PRIMARY_RULES)


def classify_subtype(text: Column | str) -> Column:
    return classify(text, SUBTYPE_RULES)


def classify_source(text: Column | str) -> Column:
    return classify(text, SOURCE_RULES)
