"""Groups of near-duplicate documents and lines against direct comparison of all pairs."""

import random

import numpy as np
import pytest

from tripscore.llm.groups import connected_components, differing, links_of_near_sketches
from tripscore.llm.jaccard_join import jaccard_groups, keep_one_of_each_group
from tripscore.llm.line_dedup import (SKETCH, _candidates, _lines, _meeting, drop_repeated_lines, edit_distances, edit_similarity, edits_by_word,
                                      shortened, sketches)


def _words(rng, count):
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(count)]


def _shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_links_equal_those_of_all_pairs(spark):
    rng, texts = random.Random(1), []
    for _ in range(12):
        base = _words(rng, 120)
        for edits in (0, 0, 1, 2, 3, 6, 12):
            copy = list(base)
            for place in rng.sample(range(120), edits):
                copy[place] = "new"
            texts.append(" ".join(copy))
    rows = {r["doc_id"]: r for r in jaccard_groups(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bucket_rows=5, block_rows=3).collect()}
    sets = {text: _shingles(text) for text in texts}
    for i, text in enumerate(texts):
        links = sum(other != text and len(sets[other] & sets[text]) >= 0.8 * len(sets[other] | sets[text]) for other in sets)
        assert rows[i]["n_links"] == links
        assert rows[i]["copy_id"] == texts.index(text)


def test_pairs_are_found_after_all_splits(spark):
    """With one text a bucket, every pair is split as often as in a very large table."""
    rng, texts = random.Random(6), []
    for _ in range(500):
        words = _words(rng, 50)
        texts += [" ".join(words), " ".join([*words[:25], "new", *words[26:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert jaccard_groups(docs, bucket_rows=1).where("n_links = 1").count() >= 0.97 * len(texts)


def test_one_document_of_a_group_stays(spark, odd_docs, no_docs):
    kept = sorted(r["doc_id"] or 0 for r in keep_one_of_each_group(odd_docs).collect())
    assert kept == [0, 1, 2, 3, 4, 5, 7, 8]
    assert keep_one_of_each_group(odd_docs).columns == odd_docs.columns
    assert jaccard_groups(no_docs).count() == 0


def test_many_edit_distances_at_once_equal_those_of_single_pairs():
    draw = random.Random(4)
    text = lambda letters: "".join(draw.choice("abcé你😀") for _ in range(letters))
    ones = [text(draw.choice((0, 1, 9, 60, 300))) for _ in range(80)]
    others = [a[:len(a) // 3] + text(draw.randrange(9)) + a[len(a) // 2:] if draw.random() < 0.7 else text(50) for a in ones]
    most = np.array([draw.randrange(80) for _ in ones], float)
    together = edit_distances(ones, others, most, cells=500)
    for a, b, limit, distance in zip(ones, others, most, together):
        alone = (1 - edit_similarity(a, b)) * max(len(a), len(b))
        assert round(alone) == distance if alone <= limit + 1e-6 else distance > limit


def test_lines_that_meet_in_several_sets_are_compared_in_the_first():
    lines = ["one two three four five six", "one two three four five six seven", "one two three four five six eight"]
    ones, others = _candidates(lines * 2, [frozenset()] * 3 + [frozenset({1}), frozenset({1}), frozenset()], np.array([0, 3, 6]), 0.6)
    assert list(zip(ones.tolist(), others.tolist())) == [(0, 1), (0, 2), (1, 2), (3, 5), (4, 5)]


def test_edit_similarity_equals_the_distance_table():
    def distance(a, b):
        above = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
            above = row
        return above[-1]

    rng = random.Random(2)
    for _ in range(500):
        a, b = ("".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in "ab")
        exact = 1 - distance(a, b) / max(len(a), len(b))
        assert abs(edit_similarity(a, b) - exact) < 1e-9
        assert (edit_similarity(a, b, 0.8) >= 0.8) == (exact >= 0.8 - 1e-9)
        one, other = (" ".join(rng.choices(["a", "bc", "def", "ghij"], k=rng.randint(1, 8))) for _ in "ab")
        assert edits_by_word(one.split(), other.split(), 99) >= distance(one, other)
        assert edits_by_word(one.split(), one.split(), 99) == 0


def test_repeated_and_nearly_repeated_lines_go(spark, odd_docs, no_docs):
    rng = random.Random(3)
    line, other = " ".join(_words(rng, 40)), " ".join(_words(rng, 40))
    near = line.replace(line.split()[20], "changed")
    docs = spark.createDataFrame([(1, f"{line}\n\n{other}"), (2, near), (3, f"alone here\n{other.upper()}")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in drop_repeated_lines(docs).collect()}
    assert rows[1]["text"] == f"{line}\n\n{other}" and rows[1]["n_lines"] == 2
    assert rows[2]["text"] == "" and rows[2]["dropped"] == [0]
    assert rows[3]["text"] == "alone here" and rows[3]["dropped"] == [1]
    odd = drop_repeated_lines(odd_docs).collect()
    assert len(odd) == odd_docs.count() and {r["text"] for r in odd if r["doc_id"] in (1, 5, 6)} == {None, "the cat sat on the mat", ""}
    assert drop_repeated_lines(no_docs).count() == 0


@pytest.mark.parametrize("kind", ["word", "letter"])
def test_lines_with_a_fifth_of_their_words_edited_are_found(spark, kind):
    rng, docs, similar = random.Random(4), [], []
    for count in (5, 10, 20, 40):
        for edits in {1, count // 10 or 1, count // 5}:
            for _ in range(60):
                line = _words(rng, count)
                edited = list(line)
                for place in rng.sample(range(count), edits):
                    edited[place] = _words(rng, 1)[0] if kind == "word" else edited[place][:2] + "x" + edited[place][3:]
                if edit_similarity(" ".join(line), " ".join(edited)) >= 0.8:
                    similar.append((len(docs) + 1, count, edits))
                docs += [" ".join(line), " ".join(edited)]
    gone = {r["doc_id"] for r in drop_repeated_lines(spark.createDataFrame(
        list(enumerate(docs)), "doc_id long, text string")).where("size(dropped) > 0").collect()}
    assert gone <= {doc_id for doc_id, _, _ in similar}
    for sort in {s[1:] for s in similar}:
        found = [doc_id in gone for doc_id, *own in similar if tuple(own) == sort]
        assert sum(found) >= 0.9 * len(found), sort
    assert len(gone) >= 0.97 * len(similar)


def test_a_long_chain_of_similar_lines_is_compared_in_small_sets(spark):
    rng = random.Random(8)
    line, chain = _words(rng, 20), []
    for step in range(600):
        line[step * 2 % 20:step * 2 % 20 + 2] = _words(rng, 2)
        chain.append(" ".join(line))
    docs = spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string")
    sizes = [r["count"] for r in _meeting(_lines(docs, 5), 0.8).groupBy("among").count().collect()]
    assert min(sizes) > 1 and max(sizes) < 60 and sum(sizes) < 15 * len(chain)
    assert drop_repeated_lines(docs).where("size(dropped) > 0").count() >= 0.97 * len(chain)


def test_all_blocks_of_large_buckets_meet(spark):
    """Three buckets, far larger than a block, whose members only resemble the ones before and after them."""
    rows = [(bucket, place * 3 + bucket, (1 << (place % 63)) - 1 if place < 63 else (1 << 62) - 1 - ((1 << (place % 62)) - 1))
            for bucket in range(3) for place in range(100)]
    shuffled = spark.createDataFrame([(*row, sketch.to_bytes(8)) for *row, sketch in rows], "bucket long, id long, sketch binary").repartition(5)
    found = connected_components(links_of_near_sketches(shuffled, 1, block_rows=10)).collect()
    assert {r["node"]: r["component"] for r in found} == {i: i % 3 for i in range(300)}


def test_columns_with_the_names_of_results_do_no_harm(spark):
    docs = spark.createDataFrame([(1, "same line\nother", "a", "b"), (2, "Same  line", "a", "b")], "doc_id long, text string, n_lines string, key string")
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "key", "n_lines", "dropped"]
    assert sorted(map(tuple, got.collect())) == [(1, "same line\nother", "b", 2, []), (2, "", "b", 1, [0])]


def test_short_sketches_differ_where_sketches_do():
    rng = np.random.default_rng(9)
    places = rng.integers(0, 2**16, (50, SKETCH), dtype=np.uint16)
    places[25:] = np.where(rng.random((25, SKETCH)) < 0.6, places[:25], places[25:])
    short = np.ascontiguousarray(shortened(places)).view(np.uint64)
    assert (differing(short[:25], short[25:], width=4) == (places[:25] % 16 != places[25:] % 16).sum(axis=1)).all()


def test_a_line_has_the_same_sketch_alone_and_among_others():
    rng = random.Random(3)
    lines = [" ".join(_words(rng, count)) for count in (5, 1, 40, 7, 300)] + ["\u00e9t\u00e9 \u4e2d\u6587 a", "x" * 3000]
    together = sketches(lines)
    assert (sketches(lines, most_letters=200) == together).all()
    assert (np.concatenate([sketches([line]) for line in lines]) == together).all()
    assert (sketches([" ".join(reversed(lines[2].split()))]) == together[2]).all()
    assert sketches([]).shape == (0, SKETCH)
