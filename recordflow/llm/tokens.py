"""Fast exact token ids of many texts with a byte-level BPE tokenizer file.

The tokenizer splits a text into pre-tokens (a word with the space before it, a run of
digits, a run of punctuation, white space) and encodes each of them alone. Words repeat far more often than
they differ, so a block of texts is split with array operations and every distinct pre-token is
encoded once, by merging its bytes in the order of the file's vocabulary. The ids are those
that the tokenizers library gives for the whole texts, strings of special tokens inside a
text included.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pandas as pd

LETTER, DIGIT, SPACE, OTHER = 1, 2, 3, 0
# What may follow an apostrophe to be cut off as a word ending of its own.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
# Distinct pre-tokens kept between blocks; beyond it the memory starts anew.
REMEMBERED = 1_500_000
# Letters, digits and white space lie below this code point.
ASSIGNED = 0x33480


class TokenCounter:
    """Token ids or counts of text blocks, for one tokenizer file.

    ``path`` names a tokenizers JSON file of the byte-level BPE kind.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            self.merge = _merger(json.load(file)["model"])
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.classes = _character_classes()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(index into the remembered pre-tokens, text number) of every pre-token."""
        joined = "".join(texts)
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes)
        starts = piece_starts(chars, self.classes, (ends - sizes)[sizes > 0])
        hashes = _piece_hashes(chars, starts)
        codes, distinct = pd.factorize(hashes)
        first = np.full(len(distinct), -1, np.int64)
        first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        if len(self.known) + len(distinct) > REMEMBERED:
            self._forget()
        known = self.known
        at = [known.get(h, -1) for h in distinct.tolist()]
        place = np.array(at, np.int64)
        new = np.flatnonzero(place < 0)
        if len(new):
            stops = np.append(starts[1:], len(chars))
            a, b = starts[first[new]].tolist(), stops[first[new]].tolist()
            merge = self.merge
            ids = [merge(joined[i:j]) for i, j in zip(a, b, strict=True)]
            place[new] = np.arange(len(self.lengths), len(self.lengths) + len(new))
            known.update(zip(distinct[new].tolist(), place[new].tolist(), strict=True))
            self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, ids), np.int64, len(ids))])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
        return place[codes], np.searchsorted(ends, starts, side="right")

    def _has_special(self, text: str) -> bool:
        return any(s in text for s in self.specials)

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        odd = [i for i, t in enumerate(texts) if self._has_special(t)]
        plain = list(texts)
        for i in odd:
            plain[i] = ""
        places, owner = self._split(plain)
        out = np.bincount(owner, self.lengths[places], len(texts)).astype(np.int64)
        for i in odd:
            out[i] = len(self._whole(texts[i]))
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text as unsigned 32-bit integers."""
        odd = [i for i, t in enumerate(texts) if self._has_special(t)]
        plain = list(texts)
        for i in odd:
            plain[i] = ""
        places, owner = self._split(plain)
        sizes = self.lengths[places]
        begin = (np.cumsum(self.lengths) - self.lengths)[places]
        stop = np.cumsum(sizes)
        flat = self.ids[np.arange(stop[-1] if len(stop) else 0) + np.repeat(begin - (stop - sizes), sizes)]
        per_text = np.bincount(owner, sizes, len(texts)).astype(np.int64)
        out = np.split(flat, np.cumsum(per_text)[:-1]) if texts else []
        for i in odd:
            out[i] = np.array(self._whole(texts[i]), np.uint32)
        return out


_COUNTERS: dict[str, TokenCounter] = {}


def token_counter(path: str) -> TokenCounter:
    """The counter of this Python process for a file, loaded on first use."""
    if path not in _COUNTERS:
        _COUNTERS[path] = TokenCounter(path)
    return _COUNTERS[path]


def _merger(model: dict):
    """A function from one pre-token to its ids.

    Merging by lowest id equals merging by the file's merge list as long as that list is in the order
    of the ids, which is checked.
    """
    import tiktoken

    vocabulary = model["vocab"]
    pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    merged = np.array([vocabulary[a + b] for a, b in pairs])
    if (np.diff(merged) <= 0).any():
        raise ValueError("the tokenizer's merges are not in the order of its ids")
    # Byte-level vocabularies write printable bytes as themselves and the others from code point 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in vocabulary.items() if all(c in byte_of for c in t)}
    made = set(merged.tolist())
    ranks = {t: i for t, i in ranks.items() if len(t) == 1 or i in made}
    return tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def _character_classes() -> np.ndarray:
    """Class of every code point, as the tokenizers library itself sees letters, digits and white space."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    points = [c for c in range(ASSIGNED) if not 0xD800 <= c < 0xE000]
    text = "".join(map(chr, points))
    where = np.array(points)
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\s+")):
        # Matches stand alone and what lies between them is removed.
        for _, (a, b) in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text):
            classes[where[a:b]] = kind
    return classes


def piece_starts(chars: np.ndarray, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in joined texts, given as code points."""
    n = len(chars)
    if not n:
        return np.zeros(0, np.int64)
    kind = classes[chars]
    starts = np.ones(n, bool)
    np.not_equal(kind[1:], kind[:-1], out=starts[1:])
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    starts |= first[:n]
    space = kind == SPACE
    # The last white-space character before other characters stands apart, and a blank joins what follows.
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:n])
    starts[last] = True
    blank = last[chars[last] == 0x20]
    starts[blank + 1] = False
    # An apostrophe that begins a pre-token takes a word ending with it.
    mark = np.flatnonzero((chars == 0x27) & starts)
    mark = mark[mark + 1 < n]
    padded = np.append(chars, np.zeros(2, chars.dtype))
    ends_text = np.append(first, np.ones(2, bool))
    for ending in ENDINGS:
        hit = mark[~ends_text[mark + 1]]
        for k, c in enumerate(ending, 1):
            hit = hit[(padded[hit + k] == ord(c)) & ~ends_text[hit + k]]
        starts[hit + 1] = False
        after = hit + 1 + len(ending)
        starts[after[after < n]] = True
    return np.flatnonzero(starts)


def _piece_hashes(chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece, alike wherever the piece stands."""
    with np.errstate(over="ignore"):
        mixed = (chars.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        place = np.arange(len(chars)) - np.repeat(starts, np.diff(np.append(starts, len(chars))))
        weight = (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0x94D049BB133111EB)
        weight ^= weight >> np.uint64(31)
        mixed *= weight | np.uint64(1)
        mixed ^= mixed >> np.uint64(32)
        return np.add.reduceat(mixed, starts) if len(starts) else np.zeros(0, np.uint64)
