"""What packing retrieves: the index against BM25 from its formula, and related documents in common sequences."""

import math
import random
from collections import Counter

import numpy as np

from recordflow.llm.packing import B, K1, TailIndex, best_first, pack_documents


def bm25(tails, seed):
    sets = [Counter(t.tolist()) for t in tails]
    mean = sum(map(len, tails)) / len(tails)
    found = Counter(token for s in sets for token in s)
    idf = {t: math.log(1 + (len(tails) - n + 0.5) / (n + 0.5)) for t, n in found.items()}
    return [
        sum(idf[t] * s[t] * (K1 + 1) / (s[t] + K1 * (1 - B + B * len(tail) / mean)) for t in sets[seed] if t in s and found[t] > 1)
        for tail, s in zip(tails, sets, strict=True)
    ]


def test_index_scores_every_tail_by_all_tokens():
    rng = np.random.default_rng(2)
    tails = [np.append(np.minimum(rng.zipf(1.3, rng.integers(0, 200)), 3000), 0).astype(np.uint32) for _ in range(300)]
    index = TailIndex(tails)
    for seed in range(0, 300, 17):
        scores = index.scores(seed)
        assert np.allclose(scores, bm25(tails, seed), rtol=1e-4)
        ranked = list(best_first(scores))
        assert sorted(ranked) == np.flatnonzero(scores > 0).tolist() and (np.diff(scores[ranked]) <= 0).all()


def test_related_documents_share_sequences_over_many_shards(spark, tokenizer_path):
    # Made up for the test: texts on 100 subjects with words of their own, far apart in the input.
    rng = random.Random(6)
    common = [f"{a}{b}" for a in ("to", "of", "in", "an") for b in ("", "d", "e", "g")]
    subjects = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for _ in range(100)]
    rows = [(i, " ".join(rng.choice(subjects[i % 100] if rng.random() < 0.5 else common) for _ in range(60))) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def related(shard):
        sequences = {}
        for p in pack_documents(docs, tokenizer_path, shard=shard).collect():
            sequences.setdefault(p.sequence_id, []).append(p.doc_id % 100)
        pairs = [a == b for found in sequences.values() for a in found[:1] for b in found[1:]]
        return sum(pairs) / len(pairs)

    # Ten shards find three quarters of what one index over all texts finds; by chance it would be one in a hundred.
    whole = related(2000)
    assert whole > 0.8 and related(200) > 0.75 * whole
