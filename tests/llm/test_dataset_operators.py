"""Manifest, ranked search and shards on small made-up tables, compared with plain reimplementations."""

import heapq
import math
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from centroidal.llm import queries
from centroidal.llm.manifest import dataset_manifest, folded_root
from centroidal.llm.ranked_search import rank_documents
from centroidal.llm.sharding import shard_documents

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, place int, query string, _piece int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORDS = "alpha Beta gamma δέλτα epsilon-zeta eta's theta9 ÉTÉ it's the the The a".split()


def text_of(i):
    return " ".join(WORDS[(i * k + k * k) % len(WORDS)] for k in range(1, 3 + i % 40))


@pytest.fixture(scope="module")
def rows():
    """Copies, repeated rows, shared and missing ids, odd texts; all invented for the tests."""
    out = [(i * i - 50, text_of(i), ["de", "en", None, "été", "EN"][i % 5], f"s{i % 3}", i, 1, "q", 2) for i in range(150)]
    out += [(10_000 + i, "the same words again and again", "en", None, None, 1, "q", 2) for i in range(60)]
    out += [(77_777_777_777 + i, t, "xx", "", 3, 1, "q", 2) for i, t in enumerate([None, "", " \n", "--", "z" * 3000, "the " * 4000])]
    out += [(None, f"no id {i}", "en", "s", i % 2, 1, "q", 2) for i in range(5)] + [(None, "no id 1", "en", "s", 1, 1, "q", 2)]
    return out + out[3:9] + [(out[4][0], "another text", out[4][2], "s", 5, 1, "q", 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root over ``nodes`` and, for each of them, its neighbours' digests up to the root."""
    proofs, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for a in range(0, len(nodes) - 1, 2):
            for i in below[a]:
                proofs[i] += nodes[a + 1]
            for i in below[a + 1]:
                proofs[i] += nodes[a]
        below = [sum(below[a : a + 2], []) for a in range(0, len(nodes), 2)]
        nodes = [joined(*nodes[a : a + 2]) for a in range(0, len(nodes), 2)]
    return nodes[0], proofs


def manifest_of(rows):
    groups = defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in rows:
        groups[lang].append((doc_id is not None, doc_id or 0, leaf_of(doc_id, source, lang, n_chars, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[g])]) for g in names]
    root, above = tree([subroot for subroot, _ in trees])
    return sorted(
        (str(doc_id if has_id else None), leaf, subroot, root, proof + rest)
        for g, (subroot, proofs), rest in zip(names, trees, above)
        for (has_id, doc_id, leaf), proof in zip(sorted(groups[g]), proofs)
    )


FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def test_manifest_equals_a_plain_tree(docs, rows):
    found = dataset_manifest(docs, FIELDS, "lang", keep=["place", "source"]).drop("place").collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in found) == manifest_of(rows)


def test_manifest_spans_several_blocks(spark):
    rows = [(i * 3_000_000_007, "t", "a" if i % 9 else "b", None, i, 1, "q", 2) for i in range(4100 * 9 // 8)]
    found = dataset_manifest(spark.createDataFrame(rows, COLUMNS), FIELDS, "lang")
    found = found.withColumn("folded", folded_root(found.leaf)).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in found) == manifest_of(rows)
    assert all(r.folded == r.root for r in found)


def test_manifest_of_one_row_and_of_none(docs, nothing):
    one = dataset_manifest(docs.where("text = 'no id 0'"), FIELDS, "lang").first()
    assert one.leaf == one.subroot == one.root and one.proof == ""
    assert dataset_manifest(nothing, FIELDS, "lang", keep=["source"]).collect() == []


def test_manifest_check_notices_changed_rows(docs, rows, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.manifest_check(docs.sparkSession, str(tmp_path)).collect()
    expected = {(i, leaf): (subroot, root, joined(proof)) for i, leaf, subroot, root, proof in manifest_of(rows)}
    assert len(found) == len(rows)
    copies = Counter(leaf_of(r[0], r[3], r[2], r[4], r[1]) for r in rows)
    changed = {leaf_of(r[0], r[3], r[2], r[4], r[1]) for r in rows if r[0] is not None and r[4] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0}
    assert changed
    for r in found:
        assert (r.folded_root == r.root) == r.verified == (r.leaf not in changed)
        if copies[r.leaf] == 1:
            assert (r.subroot, r.root, r.proof_sha256) == expected[str(r.doc_id), r.leaf]


def ranking_of(rows, items, best):
    counts = [(r[0], Counter(TERM.findall((r[1] or "").translate(LOWER)))) for r in rows]
    n_docs, all_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        asked, scores = Counter(TERM.findall((text or "").translate(LOWER))), []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * n_docs // all_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(k * weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, k in asked.items() if c[t])
            scores += [(-score, doc_id is None, doc_id or 0)] if score else []
        found += [(item, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(heapq.nsmallest(best, scores), 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def items(spark):
    asked = [(1, "the ALPHA été"), (2, None), (3, ""), (4, "nowhere"), (None, "theta9 theta9 δέλτα"), (5, "again"), (6, text_of(30) * 9), (7, "no id")]
    return asked, spark.createDataFrame(asked + asked[:1], "item_id long, text string")


def test_ranking_equals_scores_of_all_documents(docs, rows, items):
    found = rank_documents(docs, items[1], best=10)
    assert sorted(map(tuple, found.collect()), key=str) == ranking_of(rows, items[0], 10)


def test_ranking_in_blocks_of_queries_and_documents(docs, rows, items, monkeypatch):
    from centroidal.llm import ranked_search

    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 40)
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", 50)
    monkeypatch.setattr(ranked_search, "STRATUM_ROWS", 7)
    monkeypatch.setattr(ranked_search, "EXACT", 1)  # whole numbers instead of doubles
    assert sorted(map(tuple, rank_documents(docs, items[1], best=3).collect()), key=str) == ranking_of(rows, items[0], 3)


def test_ranking_of_empty_tables(docs, nothing, items):
    assert rank_documents(nothing, items[1]).collect() == []
    assert rank_documents(docs.where("text = '--'"), items[1]).collect() == []
    assert rank_documents(docs, items[1].where("item_id = 0")).columns == ["item_id", "rank", "doc_id", "score"]


def size_of(text):
    return len((text or "").encode()) + 1


def check_shards(found, rows, shards, slack):
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r[0], r[1]) for r in rows)
    slots, totals = defaultdict(list), Counter()
    for r in found:
        assert r.size == size_of(r.text)
        slots[r.shard].append(r.slot)
        totals[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    goal = sum(totals.values()) / shards
    assert all(abs(totals[s] - goal) <= slack for s in range(shards)), totals


def test_shards_are_equal_and_keep_copies_together(spark, docs, rows):
    check_shards(shard_documents(docs, shards=3).collect(), rows, 3, slack=16_002)  # one text has 16,001 bytes
    texts = [(i, f"text {i // 4} " * 9, "en", "s", 1, 1, "q", 2) for i in range(2000)]
    found = shard_documents(spark.createDataFrame(texts, COLUMNS), shards=8, tolerance=0.02).collect()
    check_shards(found, texts, 8, slack=0.04 * sum(size_of(t[1]) for t in texts) / 8)
    where = defaultdict(set)
    for r in found:
        where[r.text].add(r.shard)
    assert max(map(len, where.values())) == 1


def test_copies_that_outweigh_a_shard_are_parted(spark, monkeypatch):
    from centroidal.llm import sharding

    monkeypatch.setattr(sharding, "PIECE_BYTES", 5000)
    rows = [(i, "copy" * 20 if i % 3 else f"own text {i}" * 8, "en", "s", 1, 1, "q", 2) for i in range(3000)]
    check_shards(shard_documents(spark.createDataFrame(rows, COLUMNS)).collect(), rows, 8, slack=200)


def test_shards_of_nothing_and_of_less_than_there_are_shards(docs, nothing):
    assert shard_documents(nothing).collect() == []
    few = shard_documents(docs.where("doc_id < -30")).collect()
    assert len(few) == docs.where("doc_id < -30").count()


def test_training_shards_have_checksums(docs, rows, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.training_shards(docs.sparkSession, str(tmp_path)).collect()
    expected = Counter((r[0], size_of(r[1]), zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == expected
    assert {(r.law, r.grown_shard) for r in found} == {("bytes", None)}
