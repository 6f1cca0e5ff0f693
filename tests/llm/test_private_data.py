"""Personal data by fixed formats against plain Python, and the bootstrap over long chains of patterns."""

import datetime as dt
import re

from rows import ROWS

from recordflow.llm.private_data import find_private, redact
from recordflow.llm.url_lists import match_lists


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text):
    text = text or ""
    spans = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        spans += [("card", m)] if 13 <= len(digits) <= 19 and luhn(digits) else []
    spans += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(kind, *m.span()) for kind, m in spans]


def found_spans(docs):
    return sorted(((r.doc_id, [tuple(x) for x in r.found if x.kind != "id"]) for r in find_private(docs).collect()), key=str)


def test_fixed_formats_equal_plain_python(odd_docs, sample):
    assert found_spans(odd_docs) == sorted(((i, base_spans(t)) for i, t in ROWS), key=str)
    docs, texts = sample
    assert found_spans(docs) == sorted(((i, base_spans(t)) for i, t in texts.items()), key=str)


def test_bootstrap_follows_long_chains_of_patterns(spark):
    # Made up for the test: the words before known entities also stand before a few new ones, seven times over.
    long_word = "contact" * 20
    patterns = ["mail", "user", "member", long_word, "badge", "login", "account"]
    entities = [[f"{x}@example.org" for x in "abc"]] + [[f"{x}{k}-{k}73{k}5" for x in "QRS"] for k in range(1, 8)]
    texts = [f"{p} {e}" for k, p in enumerate(patterns) for e in entities[k] * 19 + entities[k + 1]] + ["plain Q9-12345", "plain word", "plain text"]
    found = find_private(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {texts[r.doc_id].split()[1] for r in found.filter("size(found) > 0").collect()} == {e for group in entities for e in group}


def test_columns_may_have_any_name(spark):
    # Made up for the test.
    names = ["rest", "cuts", "candidates", "start", "end", "kind", "entry"]
    docs = spark.createDataFrame([(1, "to a@b.org now", "http://x.org/a", dt.datetime(2024, 2, 1), *names)], ", ".join(["doc_id long, text string, url string, fetched_at timestamp", *(f"{n} string" for n in names)]))
    masked = redact(docs, find_private(docs)).first()
    assert masked.text == "to <EMAIL> now" and [masked[n] for n in names] == names
    changes = spark.createDataFrame([("x.org", "add", dt.datetime(2024, 1, 1))], "entry string, action string, changed_at timestamp")
    matched = match_lists(docs, changes).first()
    assert matched.listed and matched.entries == ["x.org"] and [matched[n] for n in names] == names
