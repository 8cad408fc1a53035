"""Stages of the corpus pipeline on small tables made up for the tests."""

import corpus_pipeline


def words(letter, n=60):
    return " ".join(f"{letter}{i}" for i in range(n))


def test_filters_keep_clean_documents_without_doc_id(spark, make_docs):
    docs = make_docs([(None, words("a"), "aa", "s"), (None, "short", "aa", "s"), (1, words("b"), "aa", "s"), (2, "short", "aa", "s")])
    kept = corpus_pipeline.quality_filter(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, words("a")), (1, words("b"))]


def test_near_dedup_keeps_one_row_of_each_group(spark, make_docs):
    docs = make_docs([(1, words("a")), (1, words("a")), (2, words("a")), (None, words("b")), (None, words("b")), (None, words("a")), (3, words("c"))])
    kept = corpus_pipeline.near_dedup(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, words("b")), (1, words("a")), (3, words("c"))]
