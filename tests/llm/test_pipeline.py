"""Stages of the corpus pipeline on small rows."""

import corpus_pipeline


def test_documents_without_id_pass_the_line_stage(spark, odd_docs):
    kept = corpus_pipeline.drop_repeated_lines(spark, odd_docs, "")
    assert [r["text"] for r in kept.where("doc_id is null").collect()] == ["a row without an id"]


def test_documents_with_letters_stay_if_none_has_a_language(spark, odd_docs):
    kept = corpus_pipeline.recognise_language(spark, odd_docs.selectExpr("*", "cast(null as string) as lang"), "")
    assert {r["doc_id"] for r in kept.collect()} == {None, 4, 5, 6, 7, 8}
