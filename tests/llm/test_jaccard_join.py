"""The Jaccard join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from rows import ROWS

from recordflow.llm import jaccard_join as module
from recordflow.llm.jaccard_join import similar, similar_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    least = [i for i, _ in sets]
    changed = True
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a][1] and sets[b][1] and 100 * len(sets[a][1] & sets[b][1]) >= 85 * len(sets[a][1] | sets[b][1])]
    while changed:
        changed = False
        for a, b in links:
            low = min((x for x in (least[a], least[b]) if x is not None), default=None)
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return sorted(((i, len(s), c) for (i, s), c in zip(sets, least, strict=True)), key=str)


def result(docs):
    return sorted(map(tuple, similar_documents(docs).collect()), key=str)


def edited(rng, words, share):
    return " ".join(f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in words)


@pytest.mark.parametrize(("tile_sets", "sent"), [(1024, 1 << 20), (5, 3)])
def test_equals_all_pairs(spark, odd_docs, monkeypatch, tile_sets, sent):
    monkeypatch.setattr(module, "TILE_SETS", tile_sets)
    monkeypatch.setattr(module, "SENT", sent)
    rng = random.Random(4)
    # Made up for the test: groups of near copies around the limit, short texts and a sentence that many texts share.
    rows = [(1000 + i, t) for i, t in enumerate(["a", "A b", "a  b", "a b c", "\0 \1", "\1 \0", "\0 \0", "ÀB c d e", "Àb c d e", "àb c d e"])]
    for group in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([8, 30, 90, 400]))]
        notice = " this notice stands below many of the texts" * (group % 3)
        rows += [(2000 + 100 * group + k, edited(rng, words, 0.02) + notice) for k in range(25)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert result(docs) == brute_force(rows)
    assert result(odd_docs) == brute_force(ROWS)


def test_no_documents(no_docs):
    assert result(no_docs) == []


def test_similarity_of_sets_at_the_limit():
    def packed(numbers):
        return np.array(sorted(numbers), np.int64)

    whole = packed(range(100))
    others = [packed(range(85)), packed(range(84)), packed(range(100, 200)), packed([*range(92), *range(200, 208)]), packed([*range(91), *range(200, 209)])]
    assert similar([whole], others, 85).tolist() == [[True, False, False, True, False]]
