"""Document operators against brute-force versions, on odd rows and on a small collection."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from rows import ROWS

from recordflow.llm.context_tree import score_texts
from recordflow.llm.decontamination import find_contamination
from recordflow.llm.packing import pack_documents
from recordflow.llm.private_data import find_private, redact
from recordflow.llm.quality import judge_quality, remove_boilerplate
from recordflow.llm.simhash import near_duplicates
from recordflow.llm.token_counts import count_tokens
from recordflow.llm.token_files import TokenFile, read_token_files, token_folder, write_token_files
from recordflow.llm.tokens import token_counter
from recordflow.llm.url_lists import match_lists

BLANK_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# Lengths of shared passages, and every how many words one differs.
EDITED = [(60, 20), (60, 15), (60, 10), (200, 10), (200, 8)]
ITEM_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def bag(rows):
    return Counter(map(tuple, rows))


def pairs(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def test_token_ids_equal_the_library_on_random_strings(tokenizer_path, encode):
    random.seed(5)
    texts = ["".join(random.choices(" '\n\tstrevmldA1é!🙂　 漢٣", k=random.randrange(25))) for _ in range(3000)]
    texts += [t for _, t in ROWS if t] + ["<|endoftext|> a<|endoftext|>", ""]
    got = token_counter(tokenizer_path).encode(texts)
    assert [g.tolist() for g in got] == [encode(t) for t in texts]


def test_token_counts(odd_docs, no_docs, tokenizer_path, encode):
    want = bag((i, len((t or "").encode()), len(encode(t)), len(encode(t)) > 1024) for i, t in ROWS)
    assert bag(count_tokens(odd_docs, tokenizer_path).collect()) == want
    assert count_tokens(no_docs, tokenizer_path).collect() == []


def base_quality(text):
    words = BLANK_WORDS.findall(text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {k for i, r in enumerate(runs) if often[r] > 1 for k in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if BLANK_WORDS.search(x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_figures(odd_docs, no_docs, sample):
    assert bag(r[:7] for r in judge_quality(odd_docs).collect()) == bag((i, *base_quality(t)) for i, t in ROWS)
    docs, texts = sample
    assert bag(r[:7] for r in judge_quality(docs).collect()) == bag((i, *base_quality(t)) for i, t in texts.items())
    assert judge_quality(no_docs).collect() == []


def test_boilerplate_lines_reject_only_what_consists_of_them(spark):
    notice = "All of this text may be copied by anyone who likes to copy texts"
    body = [" ".join(chr(97 + i % 26) * (1 + i // 26) + chr(97 + k) for k in range(20)) for i in range(30)]
    rows = [(i, f"{notice}\n{body[i]}", "a") for i in range(30)]
    rows += [(100, f"{notice} \nShort end.", "a"), (101, f"{notice}\nShort end.", "b")]
    # Copies of one text don't turn its lines into boilerplate.
    rows += [(200 + i, "one line of a text that was copied many times over\nand its second line of words", "a") for i in range(40)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_line_documents=20)
    assert [r.doc_id for r in judged.filter("not kept").collect()] == [100]


def test_boilerplate_is_found_among_other_shared_lines_and_copies(spark):
    def line(name, number, size):
        # Lines that differ in digits alone count as the same.
        return " ".join(f"{name}{number}x{k}" for k in range(size)).translate(str.maketrans("0123456789", "abcdefghij"))

    shared = [line("part", k, 6) for k in range(5)]
    rows = [(i, "\n".join([*shared, line("own", i, 5)])) for i in range(150)]
    # Copies of one text that hold most of a line's documents don't hide it.
    rows += [(1000 + i, "\n".join([shared[0], line("copied", 0, 40)])) for i in range(300)]
    # Near copies: each has one word of its own among 400.
    rows += [(2000 + i, "\n".join([*(line("near", k, 40) for k in range(10)), line("end", i, 1)])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' source")
    judged = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert all(judged[i].boilerplate_words == 30 and not judged[i].kept for i in range(150))
    assert all(judged[1000 + i].boilerplate_words == 6 and judged[1000 + i].kept for i in range(300))
    assert all(judged[2000 + i].boilerplate_words == 0 and judged[2000 + i].kept for i in range(600))


@pytest.mark.parametrize("copies", [0, 300, 5000])
def test_near_copies_neither_hide_nor_make_boilerplate(spark, copies):
    # Made up for the test: 200 pages share a menu of 60 words; the copies hold it too, and each changes one of 400 other words.
    rng = random.Random(1)

    def words(n):
        return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n)]

    menu, copied = " ".join(words(60)), words(400)
    rows = [(i, f"{menu}\n{' '.join(words(5))}") for i in range(100)] + [(100 + i, f"{menu}\n{' '.join(words(80))}") for i in range(100)]
    for i in range(copies):
        changed = [*copied[: i % 400], *words(1), *copied[i % 400 + 1 :]]
        rows.append((1000 + i, "\n".join([menu, *(" ".join(changed[k : k + 40]) for k in range(0, 400, 40))])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' source").repartition(8)
    judged = judge_quality(docs).select("doc_id", "kept", "boilerplate_words").collect()
    assert all(r.boilerplate_words == 60 for r in judged)
    assert {r.doc_id for r in judged if not r.kept} == set(range(100))


def test_boilerplate_lines_are_removed_and_too_short_rests_rejected(spark):
    import corpus_pipeline

    notice = " ".join(f"notice{a}{b}" for a in "ab" for b in "abcdefghijklmnopqrstuvwxyz"[: 16 if a == "a" else 15])
    letters = [f"{a}{b}" for a in "abcdefgh" for b in "abcdefghij"]
    rows = [(i, f"{notice}\n\n{' '.join(f'{x}{k}' for k in 'abcdefghijklmno')}\n") for i, x in enumerate(letters)]
    # 31 of 40 words are boilerplate, under 80%, but only nine are left.
    rows += [(100, f"{notice}\none two three four five six seven eight nine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' source")
    judged = judge_quality(docs).filter("kept")
    want = {i: t.replace(f"{notice}\n", "") for i, t in rows if i != 100}
    assert {r.doc_id: r.text for r in remove_boilerplate(docs, judged).collect()} == want
    assert {r.doc_id: r.text for r in corpus_pipeline.quality_rules(spark, docs, "").collect()} == want


def contamination(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        words = ITEM_WORDS.findall(lower(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add(item)
    for i, text in docs:
        words, hit, found = ITEM_WORDS.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if items := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= items - {None}
        listed = ",".join(sorted(map(str, found)))
        yield i, len(words), len(hit), len(found), hashlib.sha256(listed.encode()).hexdigest(), bool(hit)


def test_contamination(spark, odd_docs, no_docs, sample, data_dir):
    items = [(10, " ".join(f"shared{i}" for i in range(20, 34))), (9, "QUICK brown"), (9, "lazy dog and runs far"), (8, "x"), (7, None), (None, "word5 and5")]
    items += [(6, "The quick brown fox, jumps over the lazy dog and!"), (6, "The quick brown fox, jumps over the lazy dog and!"), (5, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert bag(find_contamination(odd_docs, benchmark).collect()) == bag(contamination(ROWS, items))
    assert not find_contamination(odd_docs, benchmark.filter("false")).filter("contaminated").collect()
    assert find_contamination(no_docs, benchmark).collect() == []
    docs, texts = sample
    benchmark = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    want = bag(contamination(texts.items(), [(r.item_id, r.text) for r in benchmark.collect()]))
    assert bag(find_contamination(docs, benchmark).collect()) == want


def components(docs, shingle=3, radius=2):
    prints = []
    for i, text in docs:
        words = BLANK_WORDS.findall(lower(text))
        runs = [" ".join(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints.append((i, sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))))
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= radius and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((prints[k][0] for k in range(len(group)) if group[k] == g and prints[k][0] is not None), default=None) for g in set(group)}
    return [(i, f"{f:016x}", least[g]) for (i, f), g in zip(prints, group, strict=True)]


def test_near_duplicates(odd_docs, no_docs, sample):
    assert bag(near_duplicates(odd_docs).collect()) == bag(components(ROWS))
    assert bag(near_duplicates(sample[0]).collect()) == bag(components(sample[1].items()))
    assert near_duplicates(no_docs).collect() == []


def test_private_data(spark, odd_docs, no_docs):
    found = {(r.doc_id, tuple(map(tuple, r.found))) for r in find_private(odd_docs).collect()}
    text = dict(ROWS)[5]
    kinds = {k: text[a:b] for k, a, b in next(f for i, f in found if i == 5)}
    assert kinds == {"email": "zoe@example.org", "ip": "10.0.0.1", "card": "4111 1111 1111 1111", "phone": "+1 (555) 123-4567"}
    assert all(not f for i, f in found if i not in (5, 6))
    assert find_private(no_docs).collect() == []
    # Made-up contacts: the word "contact:" comes before known addresses, so other identifiers behind it are found too.
    rows = [(i, f"Please contact: user{i}@example.com soon") for i in range(6)] + [(9, "Please contact: ID-778812 soon"), (10, "Room 778813, contact us")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_private(docs)
    assert {r.doc_id: r.found[0].kind for r in found.collect() if r.found} == {**{i: "email" for i in range(6)}, 9: "id"}
    masked = {r.doc_id: r.text for r in redact(docs, found).collect()}
    assert masked[0] == "Please contact: <EMAIL> soon" and masked[9] == "Please contact: <ID> soon" and masked[10] == rows[-1][1]


@pytest.mark.parametrize("kind", ["odd", "sample"])
def test_packing_holds_every_id_once(kind, odd_docs, no_docs, sample, tokenizer_path, encode):
    docs = odd_docs if kind == "odd" else sample[0]
    pieces = pack_documents(docs, tokenizer_path, window=256).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length and zlib.crc32(p.ids) == p.ids_crc32
        whole[p.doc_id, p.doc_tokens].append((p.start, ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(sum(n for _, n in s) < 256 for s in sequences.values()) <= 1
    texts = pairs(docs)

    assert sum(p.length for p in pieces) == sum(len(encode(t)) + 1 for _, t in texts)
    if kind == "sample":
        assert {i: sum((y for _, y in sorted(parts)), []) for (i, _), parts in whole.items()} == {i: [*encode(t), 0] for i, t in texts}
    assert pack_documents(no_docs, tokenizer_path).collect() == []


def test_token_files_return_what_was_written(odd_docs, no_docs, tokenizer_path, encode):
    files = write_token_files(odd_docs, tokenizer_path, token_folder(odd_docs))
    want = sorted((i is not None, i or 0, len(encode(t)) + 1) for i, t in ROWS)
    rows = sorted(read_token_files(files, odd_docs.schema["doc_id"].dataType).collect(), key=lambda r: r.start)
    assert [(r.doc_id is not None, r.doc_id or 0) for r in rows] == [w[:2] for w in want]
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()
    crc = Counter(zlib.crc32(np.array([*encode(t), 0], "<u4").tobytes()) for _, t in ROWS)
    assert Counter(r.ids_crc32 for r in rows) == crc
    for row in files.collect():
        file = TokenFile(row.path)
        for k, i in enumerate(file.index["doc_id"].to_pylist()):
            assert file[k].tolist() in [[*encode(t), 0] for j, t in ROWS if j == i]
    assert read_token_files(write_token_files(no_docs, tokenizer_path, token_folder(no_docs)), no_docs.schema["doc_id"].dataType).collect() == []


def test_language_model(odd_docs, no_docs, sample):
    for docs, texts in ((odd_docs, ROWS), (sample[0], list(sample[1].items()))):
        got = score_texts(docs).collect()
        held = [zlib.crc32(("" if i is None else str(i)).encode()) % 5 == 1 for i, _ in texts]
        tokens = [[*BLANK_WORDS.findall(lower(t)), None] for _, t in texts]
        counts = Counter(w for h, ws in zip(held, tokens, strict=True) if not h for w in ws)
        n, v = sum(counts.values()), len(counts)
        base = [sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws) for ws in tokens]
        want = sorted((str(i), h, len(ws), sum(counts[w] > 0 for w in ws), n, round(b, 4)) for (i, _), h, ws, b in zip(texts, held, tokens, base, strict=True))
        assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
        assert all(r.score < 0 for r in got)
    # Held-out texts take far fewer than eight bits a byte.
    bits = [r.bits_per_byte for r in got if r.held_out and r.bits_per_byte is not None]
    assert sum(bits) / len(bits) < 3
    assert score_texts(no_docs).collect() == []


def test_next_byte_probabilities_sum_to_one(spark):
    from recordflow.llm.context_tree import DEPTH, byte_model

    random.seed(1)
    context = int.from_bytes(b"abcab"[:DEPTH], "big")
    other = int.from_bytes(b"abdab"[:DEPTH], "big")
    rows = [(context << 8 | b, random.choice((0, 0, 3))) for b in range(256)] + [(other << 8 | b, b % 2) for b in range(256)]
    values = byte_model(spark.createDataFrame(rows, "key long, n long")).collect()
    total = defaultdict(float)
    for r in values:
        total[r.key >> 8] += 10**r.value
    assert all(abs(t - 1) < 1e-9 for t in total.values()) and len(total) == 2


def rows_moved(plan):
    """Rows that each shuffle of an executed plan wrote."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return rows_moved(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return rows_moved(plan.plan())
    mine = [plan.metrics().apply("shuffleRecordsWritten").value()] if name == "ShuffleExchangeExec" else []
    return mine + [n for k in range(plan.children().size()) for n in rows_moved(plan.children().apply(k))]


def test_url_lists_as_of_fetch_time(spark):
    # Made-up list history and captures.
    changes = [("Ads.example.com", "add", 10), ("ads.example.com", "add", 12), ("ads.example.com", "remove", 20), ("ads.example.com", "add", 30),
               ("example.org/bad/part", "add", 5), ("gone.net", "remove", 5), (None, "add", 1), ("b.net", "add", None)]
    urls = [("http://x.ads.example.com/a", t) for t in (9, 10, 19, 20, 29, 31)]
    urls += [("https://u:p@EXAMPLE.org:8080/bad/part/x?y#z", 6), ("http://example.org/bad/party", 6), ("http://badads.example.com", 11), (None, 6), ("gone.net", 7), ("", 7)]
    day = "timestamp '2024-01-01' + make_interval(0, 0, 0, {})"
    changes = spark.createDataFrame(changes, "entry string, action string, d int").selectExpr("entry", "action", f"{day.format('d')} changed_at")
    captures = spark.createDataFrame(urls + urls[:1], "url string, d int").selectExpr("url", "d", f"{day.format('d')} fetched_at", "'old' listed")
    got = bag((r.url, r.d, r.listed) for r in match_lists(captures, changes).collect())
    listed = {(urls[k][0], urls[k][1]) for k in (1, 2, 5, 6)}
    assert got == bag((u, d, (u, d) in listed) for u, d in urls + urls[:1])
    assert match_lists(captures.filter("false"), changes).collect() == []
    assert not match_lists(captures, changes.filter("false")).filter("listed").collect()


def test_pipeline_keeps_columns_and_one_copy(spark, odd_docs, data_dir):
    import corpus_pipeline

    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.columns == odd_docs.columns
    texts = [r.text for r in docs.collect()]
    assert sum("quick brown fox" in t for t in texts) == 1 and not any("zoe@" in t for t in texts)
