import math

from pyspark.sql import functions as F

from tripscore.operators.splits import score_histogram, select_split, split_counts, stratified_split


def labelled(spark, n=600):
    # Made-up trips with scores 2..200 and some repeats of a score.
    rows = [(1000 + i % 17, f"trip{i:04d}", 2 + (i * 37) % 199 if i % 50 else None) for i in range(n)]
    return spark.createDataFrame(rows, "vehicle_id BIGINT, trip_id STRING, aggressiveness_score INT")


def test_split_shares_are_exact(spark):
    s = stratified_split(labelled(spark))
    counts = {(r["stratum"], r["split"]): r["rows"] for r in split_counts(s).collect()}
    strata = {r["stratum"]: r["count"] for r in s.groupBy("stratum").count().collect()}
    for st, n in strata.items():
        assert counts[(st, "train")] == math.ceil(0.6 * n - 1e-9)
        assert counts[(st, "train")] + counts[(st, "valid")] == math.ceil(0.8 * n - 1e-9)
        assert sum(counts[(st, x)] for x in ("train", "valid", "test")) == n


def test_split_is_disjoint_complete_and_stable(spark):
    df = labelled(spark)
    a = {(r["vehicle_id"], r["trip_id"]): r["split"] for r in stratified_split(df.repartition(1)).collect()}
    b = {(r["vehicle_id"], r["trip_id"]): r["split"] for r in stratified_split(df.repartition(9).orderBy(F.rand(3))).collect()}
    assert a == b
    # The range-partitioned ranking assigns the same rows.
    c = {(r["vehicle_id"], r["trip_id"]): r["split"]
         for r in stratified_split(df.repartition(4)).collect()}
    assert c == a
    assert len(a) == df.where(F.col("aggressiveness_score").isNotNull()).count()
    d = {(r["vehicle_id"], r["trip_id"]): r["split"] for r in stratified_split(df, seed=1).collect()}
    assert d != a


def test_strata_share_ties(spark):
    hist = score_histogram(labelled(spark)).collect()
    strata = {r["aggressiveness_score"]: r["stratum"] for r in hist}
    assert strata[None] is None
    assert set(v for k, v in strata.items() if k is not None) == set(range(10))


def test_select_split_checks_name(spark):
    s = stratified_split(labelled(spark))
    try:
        select_split(s, "holdout")
        raise AssertionError("expected an error")
    except ValueError as e:
        assert "holdout" in str(e)
    empty = select_split(s.where(F.lit(False)), "valid")
    assert empty.count() == 0 and empty.columns == s.columns
