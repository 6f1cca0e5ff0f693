"""The source audit against a direct computation from its definition."""

import re
from collections import Counter, defaultdict

import pytest

from recordflow.llm import source_divergence as module
from recordflow.llm.source_divergence import source_divergence

TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows, min_documents=30, top=50):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERMS.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()

    def ranked(key, part, found, limit=None):
        order = sorted(found.items(), key=lambda x: (-x[1], x[0].encode()))[:limit]
        out.update((*key, part, item, value, k) for k, (item, value) in enumerate(order, 1))

    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_documents]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        own = {s: shares(c) for (x, s), c in counts.items() if x == lang}
        whole = shares(sum((c for (x, _), c in counts.items() if x == lang), Counter()))
        for source, share in own.items():
            ranked((lang, source), "pair", {s: sum(abs(share[t] - other[t]) for t in kept) for s, other in own.items() if s != source})
            ranked((lang, source), "term", {t: share[t] - whole[t] for t in kept if counts[lang, source][t] and share[t] > whole[t]}, top)
    return out


def result(docs, **more):
    rows = [tuple(r) for r in source_divergence(docs, **more).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_the_definition_on_a_small_collection(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    assert result(docs) == brute_force([(r.lang, r.source, r.text) for r in docs.collect()])


# Made up for the test: nulls, empty and repeated texts, ties, a source without terms, a language of one source.
ROWS = [
    ("en", "a", "One two, two THREE"), ("en", "a", "One two, two THREE"), ("en", "b", "One two, two THREE"), ("en", "b", "three é-ß 漢字 ÀB"),
    ("en", "c", None), ("en", "c", "12 + 3"), ("en", None, "one One é"), (None, "a", "one"), (None, None, "two"), ("de", "a", "eins"), ("fr", "x", ""), ("fr", "y", None),
]


@pytest.mark.parametrize("sizes", [(4096, 128), (2, 1)])
def test_odd_rows(spark, monkeypatch, sizes):
    monkeypatch.setattr(module, "SLICE_TERMS", sizes[0])
    monkeypatch.setattr(module, "BLOCK_SOURCES", sizes[1])
    docs = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "lang string, source string, text string, key string, rest int")
    assert result(docs, min_documents=1) == brute_force(ROWS, 1)
    assert result(docs, min_documents=3, top=1) == brute_force(ROWS, 3, 1)
    assert result(docs.filter("false")) == set()
