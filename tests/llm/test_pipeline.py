from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs
    kept, rows = {}, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "unused")
        ids = [r["doc_id"] for r in docs.collect()]
        kept[name], rows[name] = set(ids), len(ids)
    assert kept["language ID"] == {0, 1, 2, 6, 7, 8, 10, 11, 12}
    assert kept["exact dedup"] == {2, 6, 7, 8, 10, 11, 12}
    assert rows["exact dedup"] == len(kept["exact dedup"])
    assert docs.filter("not decodes").count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, "unused").count() == 0


def test_unlabelled_documents_stay(spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    got = corpus_pipeline.known_language(spark, unlabelled, "unused")
    assert {r["doc_id"] for r in got.collect()} == {0, 1, 2, 6, 7, 8, 10, 11, 12}


def test_documents_without_id_stay(spark):
    texts = [" ".join(f"{letter}{i * i}" for i in range(50)) for letter in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[3]), (None, texts[0])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "unused")
    assert sorted((r["text"], r["doc_id"]) for r in docs.collect()) == [(t, i) for t, i in zip(texts, [None, None, 7, 7])]
    mixed = corpus_pipeline.mix_sources(spark, docs, "unused").collect()
    assert {r["text"] for r in mixed} == set(texts) and len(mixed) <= 2 * len(texts)


def test_unlabelled_documents_get_their_language(spark):
    """Two invented languages that share no letters."""
    rows = [(i, "bad dab cab " * 9 if i % 2 else "zox xyz oxo " * 9, None if i < 4 else "xb"[i % 2], "web", 1) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, docs, "unused").collect()}
    assert got == {i: "xb"[i % 2] for i in range(40)}


def test_mix_of_repeated_rows(spark):
    rows = [(1, "same words", None, "a", 1)] * 60 + [(i, f"other {i}", None, "b", 1) for i in range(2, 62)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix_sources(spark, docs, "unused")
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] - 120) <= 1 and abs(counts["b"] - 60) <= 1
