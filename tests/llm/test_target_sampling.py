import math
import re
from hashlib import sha256
from zlib import crc32

import pytest

from tripscore.llm import target_sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text: str | None) -> list[int]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2) for i in range(len(words) - n + 1)]


def expected(docs: list[tuple], target: list[str], min_words: int, percent: int) -> list[tuple]:
    every, wanted = [b for _, text in docs for b in runs(text)], [b for text in target for b in runs(text)]
    gain = lambda b: math.floor(1000 * math.log((wanted.count(b) + 1) * (len(every) + 10_000) / ((every.count(b) + 1) * (len(wanted) + 10_000))))
    rows, fit = [], []
    for doc_id, text in docs:
        own = [gain(b) for b in runs(text)]
        weight = sum(own) // len(own) if own else 0
        drawn = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        rows.append((doc_id, len(own), weight, score))
        if doc_id is not None and len(own) >= 2 * min_words - 1:
            fit.append((-score, doc_id))
    places = {doc_id: i + 1 for i, (_, doc_id) in enumerate(sorted(fit)[:len(fit) * percent // 100])}
    return [(*row, places.get(row[0])) for row in rows]


@pytest.fixture(scope="module")
def docs():
    """Made up for the test."""
    return [(i, f"Word{i % 7}, the CAT's über-{i} naïve\n42 {'x' * (i % 3)} sat" * (i % 4)) for i in range(60)] + [
        (60, None), (61, ""), (62, "?! …"), (None, "a row without an id " * 3), (63, "İstanbul ÀB日本 " * 2000)]


def test_sample_equals_plain_python(spark, docs):
    target = ["The cat sat", "naïve 42 word1"]
    found = target_sampling.sample_towards(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, weight int"),
                                           spark.createDataFrame([(t,) for t in target], "text string"), min_words=5, percent=40)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(docs, target, 5, 40), key=str)


def test_documents_like_the_target_are_drawn_more_often(spark):
    rows = [(i, ("red green blue " if i % 2 else "one two three ") * 5) for i in range(400)]
    found = target_sampling.sample_towards(spark.createDataFrame(rows, "doc_id long, text string"),
                                           spark.createDataFrame([("green blue red green",)] * 50, "text string"), min_words=5)
    drawn = [r["doc_id"] % 2 for r in found.where("rank is not null").collect()]
    assert len(drawn) == 100 and sum(drawn) > 60


def test_no_documents_and_no_target(spark, no_docs, odd_docs):
    assert target_sampling.sample_towards(no_docs, odd_docs).count() == 0
    assert target_sampling.sample_towards(odd_docs, no_docs).count() == odd_docs.count()


def test_longer_runs_continue_the_checksums_of_shorter_ones():
    assert list(target_sampling.ngram_checksums([b"a", b"b", b"c"], 3)) == [crc32(x) for x in (b"a", b"b", b"c", b"a b", b"b c", b"a b c")]
