"""The columns that the queries report, worked out again in plain Python for a small folder of tables made up for the test."""

import hashlib
import zlib
from collections import Counter, defaultdict

import pytest

from tripscore.llm import queries
from tripscore.llm.personal_data import pattern_spans

LANGS = ["en", None, "de"]
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
crc = lambda text: zlib.crc32(text.encode())


@pytest.fixture(scope="module")
def documents():
    texts = [None, "", "!?", "Grüße an ann@example.org, 10.0.0.1 oder +1 555 123 4567", "The same TEXT twice", "The same TEXT twice", "the same text twice",
             "Wort " * 3000, "日本語 😀\n\nline", "4111 1111 1111 1111 is a card"]
    return [(i * 7 + 1, f"{text} {i % 5}" if text and i >= 10 else text, LANGS[i % 3], "web" if i % 4 else None, None if text is None else len(text))
            for i, text in ((i, texts[i % 10]) for i in range(60))]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{path}/documents.parquet")
    return path


def by_id(df) -> dict:
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def test_exact_duplicates(spark, folder, documents):
    groups = defaultdict(list)
    for doc_id, text, *_ in documents:
        groups[text or ""].append(doc_id)
    got = by_id(queries.exact_duplicate_documents(spark, folder))
    assert {i: tuple(r)[1:] for i, r in got.items()} == {
        i: (max(own), len(own), i == max(own), sha(text)) for text, own in groups.items() for i in own}


def test_shards(spark, folder, documents):
    got = by_id(queries.sharded_documents(spark, folder))
    for doc_id, text, *_ in documents:
        row = got[doc_id]
        assert (row["size"], row["text_crc32"], row["law"]) == (len((text or "").encode()) + 1, crc(text or ""), "key")
        assert 0 <= row["shard"] < 8 and row["grown_shard"] in (row["shard"], 8)
    for shard, size in Counter(r["shard"] for r in got.values()).items():
        assert sorted(r["slot"] for r in got.values() if r["shard"] == shard) == list(range(size))


def test_personal_data(spark, folder, documents):
    got = by_id(queries.personal_data_spans(spark, folder))
    for doc_id, text, *_ in documents:
        base = [f"{kind}:{start}:{end}" for kind, start, end in pattern_spans(text or "")]
        assert got[doc_id]["base_sha256"] == sha(",".join(base)) and set(base) <= set(got[doc_id]["spans"].split(","))
        counts = Counter(span.split(":")[0] for span in got[doc_id]["spans"].split(",") if span)
        assert [got[doc_id][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [counts[kind] for kind in ("email", "ip", "card", "phone")]


def test_fingerprints_of_edited_texts(spark, folder, documents):
    got, texts = by_id(queries.document_fingerprints(spark, folder)), {d[0]: d[1] or "" for d in documents}
    order = sorted(texts, reverse=True)
    for place, doc_id in enumerate(order):
        text, following = texts[doc_id], texts[order[(place + 1) % len(order)]]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = got[doc_id]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha(edited)) and 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        if edited == text:
            assert row["near_edited"] == 1 and row["fingerprint"] == row["edited_fingerprint"]


def test_manifest_notices_changed_texts(spark, folder, documents):
    got = by_id(queries.document_manifest(spark, folder))
    part = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    for doc_id, text, lang, source, n_chars in documents:
        row = got[doc_id]
        assert row["leaf"] == sha("".join(map(part, (doc_id, source, lang, n_chars, text))))
        changed = crc(str(doc_id)) % 3 == 0 and any("A" <= letter <= "Z" for letter in text or "")
        assert row["verified"] == (not changed) == (row["folded_root"] == row["root"])
    assert len({r["root"] for r in got.values()}) == 1 and len({r["subroot"] for r in got.values()}) == 3


@pytest.mark.parametrize("query", [queries.exact_duplicate_documents, queries.sharded_documents, queries.personal_data_spans,
                                   queries.document_fingerprints, queries.document_manifest, queries.encoded_documents, queries.packed_documents,
                                   queries.documents_without_repeated_lines, queries.near_duplicate_documents])
def test_no_documents_give_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_texts_without_words_are_never_sampled(spark, folder, documents):
    spark.createDataFrame([(d[0], 1, 0) for d in documents], "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(f"{folder}/labels.parquet")
    rows = by_id(queries.documents_resampled_for_quality(spark, folder))
    wordless = {d[0] for d in documents if not (d[1] or "").split()}
    assert {i for i, r in rows.items() if not r["selected"]} == wordless and sorted(r["rank"] for r in rows.values()) == list(range(1, 61))
