from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tripscore.llm import merkle

digest_of = lambda text: sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each leaf's proof, level by level."""
    nodes, proofs = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for i, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])))
            above.append((digest_of("".join(d for d, _ in run)), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0][0], proofs


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 5000, None: 9, "": 1, "fr": 64}, {f"{i:02}": 1 + i % 3 for i in range(20)}])
def test_proofs_equal_those_of_whole_trees(spark, sizes):
    rows = [(i, group, digest_of(f"{group} {i}"), "x") for group, size in sizes.items() for i in range(size)]
    found = merkle.manifest(spark.createDataFrame(rows, "doc_id long, lang string, leaf string, root_of string"))
    got = {(r["lang"], r["doc_id"]): (r["subroot"], r["root"], [tuple(level) for level in r["proof"]]) for r in found.collect()}
    groups = sorted(sizes, key=lambda g: (g is not None, g or ""))
    trees = [tree([leaf for _, group, leaf, _ in rows if group == name]) for name in groups]
    root, above = tree([subroot for subroot, _ in trees])
    assert got == {(name, i): (subroot, root, proof + end)
                   for name, (subroot, proofs), end in zip(groups, trees, above) for i, proof in enumerate(proofs)}


def test_a_proof_leads_to_the_root_only_from_its_own_leaf(spark, odd_docs):
    leaves = odd_docs.select("doc_id", F.col("count").alias("lang"), merkle.leaf_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    found = merkle.manifest(leaves).select("leaf", "root", merkle.folded(F.col("leaf"), F.col("proof")).alias("own"),
                                           merkle.folded(merkle.leaf_digest(F.lit("other")), F.col("proof")).alias("other")).collect()
    assert len(found) == odd_docs.count() and all(r["own"] == r["root"] != r["other"] for r in found)


def test_leaf_digest_tells_null_from_empty_and_where_values_end(spark):
    row = spark.range(1).select(*(merkle.leaf_digest(*map(F.lit, values)).alias(f"c{i}") for i, values in
                                  enumerate([(None, "é"), ("", "é"), ("a", "bc"), ("ab", "c")]))).first()
    assert list(row) == [digest_of(t) for t in ("-2:é", "0:2:é", "1:a2:bc", "2:ab1:c")]


def test_no_leaves(spark):
    assert merkle.manifest(spark.createDataFrame([], "doc_id long, lang string, leaf string")).collect() == []
