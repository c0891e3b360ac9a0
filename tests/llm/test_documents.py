"""Sharding, exact duplicates, fingerprints, quality sample, language and personal data on small rows."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS
from tripscore.llm import exact_dedup, imatch, importance, language, personal_data, shard_tree


def test_a_new_region_only_takes_documents_in(spark, odd_docs, no_docs):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = shard_tree.place_documents(docs, shard_tree.even_tree(8), shard_tree.even_tree(9)).toPandas()
    assert ((rows["shard"] == rows["grown_shard"]) | (rows["grown_shard"] == 8)).all() and (rows["grown_shard"] == 8).any()
    for _, own in rows.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own))) and 250 < len(own) < 500
    assert set(rows["size"]) == {3}
    assert shard_tree.place_documents(odd_docs, {"r": {"a": {0: 1.0, 1: 0.0}}}).select("shard").distinct().count() == 1
    assert shard_tree.place_documents(no_docs, shard_tree.even_tree(8)).count() == 0


def test_the_largest_doc_id_of_equal_texts_stays(odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(odd_docs).collect()}
    assert (rows[5]["keep_id"], rows[5]["kept"], rows[5]["group_size"]) == (6, False, 3)
    assert rows[1]["keep_id"] == 2 and rows[1]["text_sha256"] == hashlib.sha256(b"").hexdigest()
    assert rows[None]["kept"]
    assert exact_dedup.drop_exact_duplicates(no_docs).count() == 0


def test_next_text_follows_descending_doc_id(spark, no_docs):
    ids = random.Random(6).sample(range(10_000), 300)
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    order = sorted(ids, reverse=True)
    wanted = {str(i): str(n) for i, n in zip(order, order[1:] + order[:1])}
    for blocks in (1, 7):
        assert {r["text"]: r["next_text"] for r in imatch.with_next(docs, blocks, "text").collect()} == wanted
    assert imatch.with_next(no_docs, 3, "text").count() == 0


def test_equal_texts_have_equal_fingerprints_and_edits_lower_the_likeness(spark, odd_docs):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(300)]
    texts = [" ".join(rng.sample(words, 60)) for _ in range(50)]
    docs = spark.createDataFrame([(i, t, " ".join(["new", *t.split()[3:]]), texts[i - 1]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, edited string, other string")
    known = imatch.lexicon(docs, commonest=0.9)
    for name in ("text", "edited", "other"):
        docs = imatch.add_fingerprint(docs, known, name, f"{name}_print")
    near, far = docs.select(F.avg(imatch.likeness("text_print", "edited_print")), F.avg(imatch.likeness("text_print", "other_print"))).first()
    assert near > far + 0.3
    prints = {r["doc_id"]: r["fingerprint"] for r in imatch.add_fingerprint(odd_docs, imatch.lexicon(odd_docs)).collect()}
    assert prints[5] == prints[6] != prints[4] and prints[1] is None


def test_the_sample_prefers_texts_like_the_good_ones(spark, odd_docs, no_docs):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, " ".join(rng.choices(["river", "stone", "tree"] if i % 2 else ["$$$", "buy", "win"], k=40)))
                                  for i in range(200)], "doc_id long, text string")
    rows = importance.resample(docs, docs.where("doc_id % 2 = 1 and doc_id < 100"), 0.5).toPandas()
    assert rows["selected"].sum() == 100 and (rows.loc[rows["selected"], "doc_id"] % 2 == 1).mean() > 0.95
    assert importance.resample(odd_docs, no_docs, 0.5).count() == odd_docs.count()
    assert importance.resample(no_docs, no_docs, 0.5).count() == 0


def test_fingerprints_of_a_text_with_very_many_copies(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    texts = [" ".join(rng.sample(words, 40)) for _ in range(200)]
    often = " ".join(rng.sample(words, 40))
    docs = spark.createDataFrame(list(enumerate(texts + [often] * 100)), "doc_id long, text string")
    edited = often.rsplit(" ", 1)[0] + " changed"
    pair = spark.createDataFrame([(often, edited)], "text string, edited string")
    known = imatch.lexicon(docs)
    pair = imatch.add_fingerprint(imatch.add_fingerprint(pair, known), known, "edited", "edited_fingerprint")
    assert pair.select(imatch.likeness("fingerprint", "edited_fingerprint")).first()[0] > 0.5


def test_languages_of_texts_not_learnt_from(spark, odd_docs, no_docs):
    rng, parts = random.Random(9), {"de": ["ung", "sch", "ein", "heit"], "fr": ["eau", "oux", "é", "ment"], "en": ["th", "ing", "ow", "ly"]}
    docs = spark.createDataFrame([(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(60)), lang)
                                  for i, lang in enumerate(list(parts) * 40)], "doc_id long, text string, lang string")
    network = language.train(docs.where("doc_id < 80"))
    rows = language.predict(docs.where("doc_id >= 80"), network).join(docs, "doc_id")
    assert rows.where("lang = lang_pred").count() >= 0.95 * rows.count()
    odd = {r["doc_id"]: r["lang_pred"] for r in language.predict(odd_docs, network).collect()}
    assert odd[1] == odd[2] == odd[3] == "und" and odd[5] != "und"
    assert language.train(no_docs.withColumn("lang", F.lit("en"))) is None and language.predict(no_docs, None).count() == 0


def test_copies_leave_room_for_other_texts_to_learn_from(spark, monkeypatch):
    learnt = []
    monkeypatch.setattr(language.ByteNetwork, "fit", lambda self, rows, labels: learnt.append(rows) or self)
    texts = ["one text with many copies"] * 300 + ["".join(random.Random(i).choices("abcdefgh", k=30)) for i in range(20)]
    language.train(spark.createDataFrame([(text, "en") for text in texts], "text string, lang string"), most=21)
    assert len(np.unique(learnt[0], axis=0)) == 21


def test_personal_data_in_known_and_other_spellings(spark, odd_docs, no_docs):
    # the addresses and numbers are made up for this test
    text = "write to an.na@mail.example.com or +1 (517) 555-5141, host 10.0.0.7 not 10.0.0.700, card 4111 1111 1111 1111."
    rows = personal_data.find_spans(spark.createDataFrame([(1, text), (2, "or call (517) 555 5141 today")], "doc_id long, text string")).collect()
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in rows[0]["base"]] == [
        ("email", "an.na@mail.example.com"), ("phone", "+1 (517) 555-5141"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111")]
    assert set(rows[0]["base"]) <= set(rows[0]["spans"])
    assert [s["kind"] for s in rows[1]["spans"]] == ["phone"] and rows[1]["base"] == []
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask(odd_docs).collect()}
    assert masked == dict(ODD_TEXTS) and personal_data.mask(no_docs).count() == 0
