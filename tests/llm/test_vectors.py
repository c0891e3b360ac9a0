import numpy as np
import pytest

from tripscore.llm import cosine_groups, groups


def expected(rows: list[tuple[int | None, list | None]]) -> list[tuple]:
    """All pairs compared, one by one."""
    usable = lambda v: bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
    scaled = [np.array(v) / max(map(abs, v)) if i is not None and usable(v) else None for i, v in rows]
    unit = [None if v is None else v / np.linalg.norm(v) for v in scaled]
    near = lambda a, b: unit[a] is not None and unit[b] is not None and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95
    found = []
    for at, (own, _) in enumerate(rows):
        reached, ahead = {at}, [at]
        while ahead:
            place = ahead.pop()
            new = {other for other in range(len(rows)) if near(place, other)} - reached
            reached |= new
            ahead += new
        links = {rows[other][0] for other in range(len(rows)) if near(at, other)} - {own}
        least = None if own is None else min(rows[other][0] for other in reached)
        found.append((own, len(links), least, own == least))
    return found


def found(df) -> list[tuple]:
    return [tuple(r) for r in df.select("vec_id", "n_links", "component_id", "kept").collect()]


order = lambda rows: sorted(rows, key=str)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = [[float(x) for x in v] for v in rng.normal(size=(40, 16))]
    for centre, noise in ((0, 0.05), (1, 0.2), (2, 0.3)):  # close, on both sides of the limit, mostly beyond it
        rows += [[float(x) for x in np.array(rows[centre]) + noise * rng.normal(size=16)] for _ in range(25)]
    rows += [rows[0]] * 5 + [[2.5 * x for x in rows[3]]]
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, rows[4][:8], [1e-200] * 16, [1e200] * 16]
    numbered = [(int(i), v) for i, v in zip(rng.permutation(len(rows)), rows)]
    return [*numbered, numbered[0], (None, rows[0])]


def test_links_equal_those_of_all_pairs(spark, vectors):
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, embedding array<double>, n_links string")
    assert order(found(cosine_groups.cosine_groups(df, tables=60))) == order(expected(vectors))


def test_large_buckets_are_compared_in_blocks(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    assert order(found(cosine_groups.cosine_groups(df, tables=4, key_bits=1, block_rows=10))) == order(expected(vectors))


def test_no_vectors(spark):
    assert found(cosine_groups.cosine_groups(spark.createDataFrame([], "vec_id long, embedding array<float>"))) == []


def test_leading_connects_chains():
    assert groups.leading(6, np.array([4, 1, 3]), np.array([3, 4, 5])).tolist() == [0, 1, 2, 1, 1, 1]
