"""Stages of the corpus pipeline on a few rows made up for the tests."""

import corpus_pipeline


def test_mix_is_larger_than_the_corpus(spark):
    rows = [(i, "word " * (5 + i % 7), f"s{i % 3}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    words = lambda texts: sum(len(t.split()) for t in texts)
    assert abs(words(r["text"] for r in mixed) / words(t for _, t, _ in rows) - 1.5) < 0.02


def test_documents_without_id_are_judged_and_mixed(spark, scratch):
    # "grumblefoo" stands for an insult
    rows = [(i, f"plain text number {i} " * 5 + "grumblefoo " * (i % 4 == 0), "s") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _, _ in rows], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    rows += [(None, "plain text " * 5 + "grumblefoo", "s"), (None, "plain text " * 5, "s"), (None, "more plain text", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = corpus_pipeline.drop_toxic(spark, docs, scratch).where("doc_id IS NULL")
    assert sorted(r["text"] for r in clean.collect()) == ["more plain text", "plain text " * 5]
    # every document of a lone source is taken once or twice
    mixed = corpus_pipeline.mix_to_weights(spark, docs, scratch).where("doc_id IS NULL")
    assert {r["text"] for r in mixed.collect()} == {t for i, t, _ in rows if i is None}


COLUMNS = "doc_id long, text string, source string, lang string, n_chars long, copy int, copies int, component_id int"


def document(doc_id, text, source="s"):
    return (doc_id, text, source, "en", len(text or ""), 1, 2, 3)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    near = text.replace("word59", "other")
    rows = [document(5, text), document(3, near), document(3, near), document(None, text), document(None, text), document(8, text.upper())]
    rows += [document(i, t) for i, t in ((20, None), (21, None), (22, ""), (22, ""), (23, "short"), (24, "another text of its own"))]
    rows += [document(None, None)] * 2
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r["doc_id"], r["text"]) for r in kept.collect()]
    group = [f for f in found if f[1] and f[1].lower()[:5] == "word0"]
    assert len(group) == 1
    others = [(20, None), (21, None), (22, ""), (23, "short"), (24, "another text of its own"), (None, None)]
    assert sorted(set(found) - set(group), key=str) == sorted(others, key=str) and len(found) == 1 + len(others)
    assert corpus_pipeline.keep_one_of_near_copies(spark, docs.limit(0), "").collect() == []


def test_mix_keeps_columns_with_names_like_its_own(spark):
    docs = spark.createDataFrame([document(i, "some words " * (i % 5 + 1), f"s{i % 2}") for i in range(50)], COLUMNS)
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {(r["copy"], r["copies"]) for r in mixed.collect()} == {(1, 2)}
    assert corpus_pipeline.mix_to_weights(spark, docs.limit(0), "").collect() == []


def test_all_stages_on_odd_documents(spark, scratch):
    """Personal data, insults ("grumblefoo") and copies are made up for the test."""
    rows = [document(i, f"text {i} with words {i * i} {i + 7} {i * 3} {i * 5}. " * 3 + "grumblefoo " * (i % 4 == 0), f"s{i % 3}") for i in range(200)]
    rows += [document(1000 + i, "write to someone@example.org about the same old story of copies") for i in range(30)]
    rows += [document(2000, None), document(2001, ""), document(None, "no id, but words enough to be kept"), document(2002, "no source here", None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, texts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch).cache()
        if name != "packing":
            assert docs.columns == columns
            texts[name] = [r["text"] for r in docs.collect()]
    assert not any("grumblefoo" in (t or "") for t in texts["toxicity"]) and len(texts["toxicity"]) == len(rows) - 50
    assert sum("same old story" in (t or "") for t in texts["near copies"]) == 1
    assert not any("@example" in (t or "") for t in texts["personal data"])
    assert len(texts["personal data"]) == len(texts["near copies"]) == len(rows) - 50 - 29
    packed = docs.collect()
    assert sum(r["start"] == 0 for r in packed) == len(texts["mix"])
