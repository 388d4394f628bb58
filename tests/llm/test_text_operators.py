"""Every operator on small made-up rows, compared with a plain reimplementation."""

import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from centroidal.llm import components, hot_keys, ngram_join, paragraph_sketch, toxicity
from centroidal.llm.balanced_mix import mix_sources, source_targets
from centroidal.llm.ngram_join import similar_documents
from centroidal.llm.packing import fill_sequences, pack_documents
from centroidal.llm.paragraph_sketch import differing_keys, fingerprint, likeness, paragraph_keys, stored_difference
from centroidal.llm.personal_data import find_personal_data, mask_personal_data
from centroidal.llm.repeated_passages import cut_repeats
from centroidal.llm.segment_search import top_products
from centroidal.llm.token_counts import count_tokens
from centroidal.llm.toxicity import learn_toxicity, score_toxicity
from centroidal.llm.url_rules import judge_urls, site_rule, words_rule
from centroidal.llm.word_tokens import WordEncoder, read_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, source string, id string, node long, size int"


def sentence(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta épsilon zeta eta theta iota kappa".split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, odd and empty texts; all invented for the tests."""
    rng = random.Random(3)
    base, passage = [sentence(rng, 80) for _ in range(8)], sentence(rng, 30)
    out = [None, "", " \t\n", "one", "One", "two words", "a" * 400, "ab " * 90, base[0], base[0].upper()]
    for i, text in enumerate(base * 3):
        words = text.split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words) + (" " + passage if i % 5 == 0 else ""))
    return [*out, sentence(rng, 9000), "é" * 120 + "\U0001f600" * 60]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that operators use inside."""
    rows = [(7 * i + 3, t, None if i % 7 == 0 else f"s{i % 3}", "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_short_pieces_share_sequences():
    assert sum(n for n, _ in fill_sequences({100: 1000}, 4096)) == 25
    rng = random.Random(8)
    histogram = Counter(rng.randint(20, 200) for _ in range(100_000))
    kinds = fill_sequences(histogram, 4096)
    placed = Counter()
    for n, lengths in kinds:
        assert sum(lengths) <= 4096
        for length in lengths:
            placed[length] += n
    assert placed == histogram
    tokens = sum(length * n for length, n in histogram.items())
    assert tokens / (4096 * sum(n for n, _ in kinds)) > 0.98


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def rows_by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize(("block", "share"), [(256, 1000), (3, 1)])
def test_similar_documents_equal_all_pairs(docs, nothing, monkeypatch, block, share):
    """Also where families fill many blocks, no key counts as hot, and edges don't fit in one task."""
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", block)
    monkeypatch.setattr(hot_keys, "HOT_SHARE", share)
    monkeypatch.setattr(components, "LOCAL_EDGES", block if block < 256 else components.LOCAL_EDGES)
    sets = {}
    for r in docs.collect():
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), r["text"] or ""))
        sets[r["doc_id"]] = {tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = rows_by_id(similar_documents(docs, words=4, similarity=(85, 100)))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 5
    assert similar_documents(nothing).count() == 0


def test_one_python_worker_per_task_compares_documents(docs, monkeypatch):
    """Edges are read from files where they are joined up, so no task runs two Python steps."""
    plans = []

    def seen(edges):
        plans.append(edges._jdf.queryExecution().optimizedPlan().toString())
        return components.components(edges)

    monkeypatch.setattr(ngram_join, "components", seen)
    similar_documents(docs)
    assert len(plans) == 3 and not any("MapInArrow" in p for p in plans)


def test_repeats_are_cut_byte_by_byte(docs, nothing):
    seen, expected = set(), {}
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        text = (r["text"] or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(text[i : i + 100])
        spans = [(m.start(), m.end()) for m in re.finditer(b"\1+", bytes(gone))]
        expected[r["doc_id"]] = (len(text), spans, bytes(b for b, g in zip(text, gone) if not g))
    found = rows_by_id(cut_repeats(docs))
    assert {i: (r["n_bytes"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for i, r in found.items()} == expected
    assert sum(bool(e[1]) for e in expected.values()) > 5
    assert cut_repeats(nothing).count() == 0


def test_texts_are_shuffled_once_to_cut_repeats(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/docs")
    cut = cut_repeats(spark.read.parquet(f"{tmp_path}/docs"))
    cut.collect()
    plan = cut._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    reused = [line for line in plan.splitlines() if "ReusedExchange" in line]
    assert len(reused) == 1 and "text#" in reused[0]
    assert plan.count("Exchange hashpartitioning") - len(reused) == 5


def test_token_counts_and_packing_equal_the_library(docs, nothing, vocabulary):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(vocabulary)
    ids = {r["doc_id"]: encoder.encode(r["text"] or "", add_special_tokens=False).ids for r in docs.collect()}
    assert {i: r["n_tokens"] for i, r in rows_by_id(count_tokens(docs, vocabulary)).items()} == {i: len(t) for i, t in ids.items()}
    assert count_tokens(nothing, vocabulary).count() == 0

    pieces = pack_documents(docs, vocabulary, capacity=512).collect()
    taken, sequences = Counter(), defaultdict(list)
    for p in pieces:
        own = [*ids[p["doc_id"]], 2][p["start"] : p["start"] + p["length"]]
        assert zlib.crc32(np.array(own, "<u4").tobytes()) == p["ids_crc32"] and len(own) == p["length"]
        taken[p["doc_id"]] += p["length"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert taken == {i: len(t) + 1 for i, t in ids.items()}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert pack_documents(nothing, vocabulary).count() == 0


def test_special_strings_count_as_the_library_counts_them(spark, vocabulary):
    from tokenizers import Tokenizer

    odd = ["<|endoftext|>", "a<|startoftext|>b don't", "x y z", "Á é", "12 345", "\x1c\x1d"]
    found = count_tokens(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), vocabulary)
    expected = {i: len(Tokenizer.from_file(vocabulary).encode(t, add_special_tokens=False).ids) for i, t in enumerate(odd)}
    assert {i: r["n_tokens"] for i, r in rows_by_id(found).items()} == expected


def test_words_are_encoded_once_in_any_case_and_before_punctuation(vocabulary):
    encoder = WordEncoder(read_vocabulary(vocabulary))
    encoder.ids(b"Word, word. WORD word,")
    assert sorted(encoder._ids) == [b",", b".", b"word"]


def test_folded_words_keep_the_ids_of_the_library(vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    encoder = WordEncoder(read_vocabulary(vocabulary))
    marks = ["H\u0331 h\u0331", "I\u0307 İ", "T\u0308,\u0301 a,\u0338"]  # some letters join with a mark in one case only
    special = ["<|ENDOFTEXT|> a,b", "A<|endoftext|>, B."]
    for text in ["U.S.A., e.g. (A).,; x..y a,.b", "Don'T, we'LL.'s 1,5.A", "É, É. ÀB.C ẞ ſ K", "", *marks, *special]:
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text.encode()), "<u4").tolist() == expected, text


def test_sequences_are_filled_well():
    rng = random.Random(1)
    histogram = Counter(min(4096, int(rng.expovariate(1 / 600)) + 1) for _ in range(50_000))
    kinds = fill_sequences(histogram, 4096)
    placed = Counter()
    for n, lengths in kinds:
        assert sum(lengths) <= 4096
        for length in lengths:
            placed[length] += n
    assert placed == histogram
    assert sum(n for n, _ in kinds) * 4096 < 1.02 * sum(k * v for k, v in histogram.items())


def test_mix_meets_targets(docs, nothing):
    mixed = mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2.0)
    rows = mixed.collect()
    sizes = {r["doc_id"]: len(WORD.findall(r["text"] or "")) for r in docs.collect()}
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    taken = Counter()
    for r in rows:
        assert 0 <= r["copies"] <= 2
        taken[source[r["doc_id"]]] += r["copies"] * r["size"]
    near = max(sizes.values()) / 2  # the longest text is taken whole or not
    for r in rows:
        assert abs(taken[source[r["doc_id"]]] - r["target"]) <= near
    again = mix_sources(docs.repartition(5), weights=(3, 1, 2), share=1.5, most=2.0)
    assert sorted(again.collect()) == sorted(rows)
    assert mix_sources(nothing, weights=(1,)).count() == 0


def test_excess_is_shared_again():
    targets = source_targets({"a": 10, "b": 1000, None: 1000}, (3, 1, 2), 1.5, 2.0)
    assert targets["a"] == 20 and targets[None] == pytest.approx(1996.6666) and targets["b"] == pytest.approx(998.3333)


PRIVATE = [  # invented addresses and numbers
    (1, "mail a.b@c.de and x@y, a@b.c_d@e.fg. ip 1.2.3.4 5.6.7.888 1.2.3.4.5.6.7.8"),
    (2, "card 4111 1111 1111 1111, 4111-1111-1111-1112, 12345678901234567890123; +49 (30) 1234-567 or +1 2"),
    (3, "iban DE89 3704 0044 0532 0130 00 but DE88 3704 0044 0532 0130 00; ssn 078-05-1120, part 078-05-1120"),
    (4, None),
    (5, ""),
    (6, "é\U0001f600 z@example.org " + "1" * 5000 + " " + "a.b" * 3000 + " 9.9.9.9"),
]


def test_personal_data_spans(spark):
    found = {
        r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]]
        for r in find_personal_data(spark.createDataFrame(PRIVATE, "doc_id long, text string")).collect()
    }
    text = dict(PRIVATE)
    shown = {i: [(k, text[i][a:b]) for k, a, b in spans] for i, spans in found.items()}
    assert shown[1] == [
        ("email", "a.b@c.de"), ("email", "a@b.c"), ("email", "_d@e.fg"), ("ip", "1.2.3.4"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
    ]
    assert shown[2] == [("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-567")]
    assert shown[3] == [("iban", "DE89 3704 0044 0532 0130 00"), ("national_id", "078-05-1120")]
    assert found[4] == found[5] == []
    assert found[6][0] == ("email", 3, 16) and found[6][-1][0] == "ip"


def test_very_long_texts_take_linear_time(spark):
    """100,000 invented addresses, one a line: a few seconds each, where quadratic work would take an hour."""
    text = "\n".join(f"a{i}@b{i % 97}.example.org" for i in range(100_000))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    (spans,) = (r["spans"] for r in find_personal_data(df).collect())
    assert [text[s["start"] : s["end"]] for s in spans] == text.split("\n")
    assert time.monotonic() - started < 60
    started = time.monotonic()
    printed = df.select(paragraph_keys(F.col("text")).alias("keys")).select(fingerprint(F.col("keys"))).first()[0]
    assert printed.startswith("100000,") and time.monotonic() - started < 60


def test_rows_that_come_twice_keep_their_text(spark):
    text = "a passage of a good many words that is longer than the window of one hundred bytes, made up for this test"
    rows = [(1, text)] * 3 + [(2, text + " and more")] * 2 + [(3, "short")] * 2
    for parts in (1, 5):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        found = sorted((r["doc_id"], bytes(r["kept"]).decode()) for r in cut_repeats(docs, window=100).collect())
        assert found == [(1, text)] * 3 + [(2, " and more")] * 2 + [(3, "short")] * 2


def test_personal_data_is_masked(spark):
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(spark.createDataFrame(PRIVATE, "doc_id long, text string")).collect()}
    assert masked[2].startswith("card <CARD>, 4111-1111-1111-1112, ") and "<PHONE> or +1 2" in masked[2]
    assert masked[4] is None and masked[5] == ""


def test_sketches_recover_differing_paragraphs(spark):
    rng = random.Random(2)
    lines = [sentence(rng, 6) for _ in range(900)]
    pairs = [("", None), ("a\nb", "a\nb"), ("a\nb", "b\na\n")]
    pairs += [("\n".join(lines[:n]), "\n".join(lines[d:n])) for n in (3, 40, 900) for d in (1, n // 2, n - 1)]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "doc_id long, a string, b string")
    keyed = df.select("doc_id", paragraph_keys(F.col("a")).alias("a"), paragraph_keys(F.col("b")).alias("b")).cache()
    for r in keyed.select("*", differing_keys(F.col("a"), F.col("b")).alias("d"), likeness(F.col("a"), F.col("b")).alias("n")).collect():
        assert sorted(r["d"]) == sorted(set(r["a"]) ^ set(r["b"]))
        assert r["n"] == pytest.approx(1 - len(r["d"]) / max(1, len(r["a"]) + len(r["b"])))
    prints = [r[0] == r[1] for r in keyed.orderBy("doc_id").select(fingerprint(F.col("a")), fingerprint(F.col("b"))).collect()]
    assert prints == [a == b or not (a or b) for a, b in pairs]


def test_stored_fingerprints_give_the_difference(spark, scratch):
    rng = random.Random(4)
    lines = [f"{i} {sentence(rng, 4)}" for i in range(1200)]
    pairs = [(lines[:a], lines[b:c]) for a, b, c in ((200, 100, 300), (400, 400, 800), (5, 3, 900), (900, 0, 0), (900, 3, 40), (100, 10, 95))]
    df = spark.createDataFrame([("\n".join(a), "\n".join(b)) for a, b in pairs], "a string, b string")
    keyed = df.select(paragraph_keys(F.col("a")).alias("a"), paragraph_keys(F.col("b")).alias("b"))
    keyed.select("*", fingerprint(F.col("a")).alias("fa"), fingerprint(F.col("b")).alias("fb")).write.parquet(f"{scratch}/prints")
    for r in spark.read.parquet(f"{scratch}/prints").select("a", "b", stored_difference(F.col("fa"), F.col("fb")).alias("d")).collect():
        assert sorted(r["d"]) == sorted(set(r["a"]) ^ set(r["b"]))


def test_differences_are_whole_where_all_tables_stay_mixed(spark, monkeypatch):
    monkeypatch.setattr(paragraph_sketch, "THIRD", 1)
    df = spark.createDataFrame([("\n".join("abcdefgh"), "\n".join("efghijklmn"))], "a string, b string")
    keyed = df.select(paragraph_keys(F.col("a")).alias("a"), paragraph_keys(F.col("b")).alias("b")).cache()
    r = keyed.select("*", differing_keys(F.col("a"), F.col("b")).alias("d")).first()
    assert sorted(r["d"]) == sorted(set(r["a"]) ^ set(r["b"]))


def test_toxicity_knows_unseen_misspellings(spark, nothing):
    rng = random.Random(4)  # "grumblefoo" stands for an insult
    forms = ["grumblefoo", "grumblefoos", "Grumblefoo,", "grumblefo"]
    rows = [(i, sentence(rng, 40) + (" " + rng.choice(forms) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    asked = [(1, sentence(rng, 40) + " grumblefooed"), (2, sentence(rng, 40)), (3, None), (4, "")]
    scores = {i: r["score"] for i, r in rows_by_id(score_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), model)).items()}
    assert scores[1] > 0.5 > 0.3 > scores[2] and scores[3] == scores[4] and 0 <= scores[3] <= 1
    untrained = learn_toxicity(nothing, docs.select("doc_id", "toxic"))
    assert score_toxicity(nothing, untrained).count() == 0


def test_scoring_takes_little_memory_beside_the_texts(spark):
    """20,000 made-up words, each new to the scorer, in 2,000 texts that arrive together."""
    rng = random.Random(4)
    words = [f"word{i}" for i in range(20_000)]
    texts = [" ".join([*words[10 * i : 10 * i + 10], *rng.choices(words, k=200)]) for i in range(2000)]
    scores = np.random.default_rng(4).normal(size=toxicity.BUCKETS).astype(np.float32)
    shared = spark.sparkContext.broadcast((scores, 0.5))
    batch = pa.record_batch([pa.array(range(2000)), pa.array(texts)], names=["id", "text"])
    shared.value
    tracemalloc.start()
    found = [x for part in toxicity._score([batch], shared) for x in part.column(1).to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20, peak
    scorer = toxicity.Scorer(scores, 0.5)
    assert found == [scorer.score([t.encode()])[0] for t in texts]


def test_longest_url_rule_wins(spark):
    rules = [site_rule("block", "net"), site_rule("allow", "example.net", "/en/"), site_rule("block", "a.org", "/im")]
    urls = {
        "http://Example.NET/en/x?q": ("example.net", "/en/x", "example.net/en/", "allow"),
        "http://x.example.net/EN/": ("x.example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://b.a.org/images": ("b.a.org", "/images", "a.org/im", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://c.com/free-money#a": ("c.com", "/free-money", None, "block"),
        "no scheme.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, rules, [words_rule("block", "free-money")]).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(urls.values())


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.integers(-40, 40, 12).astype(float).tolist()) for i in range(700)]
    rows += [(i, rows[i % 5][1]) for i in range(700, 720)]  # ties
    odd = [(900, None), (910, [float("nan")] * 12), (920, [None] * 12), (930, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = top_products(vectors.where("vec_id % 10 = 0"), vectors, k=5).collect()
    expected = []
    for i, q in rows:
        if i % 10 == 0:
            best = sorted((-int(np.dot(q, x)), j) for j, x in rows if j != i)[:5]
            expected += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)
