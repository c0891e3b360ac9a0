"""How far new data has moved from the data that a model was trained on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscore.operators.ranking import running_sums


def feature_drift(trips: DataFrame, requests: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: the rows of both sides, the share that lacks it, and the distance between its distributions.

    The distance is the largest difference, over all values x, between the shares of both sides' present values that are
    at most x (Kolmogorov-Smirnov).  0, NULL and NaN are missing; other values are rounded to 6 decimals.  A share is NULL for
    a side without rows, and the distance if a side has no present value.

    Equal values are counted before they move, and the running counts of all features are taken over one sorted, distributed table.
    """
    sides = {"trip": trips, "request": requests}

    def values(side: str) -> DataFrame:
        cells = [F.struct(F.lit(i).alias("place"), F.when((F.col(f) != 0) & ~F.isnan(f), F.round(F.col(f).cast("double"), 6) + 0.0).alias("value"))
                 for i, f in enumerate(features)]
        return sides[side].select(F.inline(F.array(*cells))).groupBy("place", "value").agg(F.count("*").alias("rows")).select(
            "place", "value", *(F.when(F.lit(s == side), F.col("rows")).otherwise(F.lit(0)).alias(s) for s in sides))

    counted = values("trip").unionByName(values("request")).groupBy("place", "value").agg(*(F.sum(s).alias(s) for s in sides))
    counted = counted.checkpoint(eager=True)
    present = F.col("value").isNotNull()
    totals = {r["place"]: r for r in counted.groupBy("place").agg(  # one row per feature
        *(F.sum(s).alias(f"{s}_rows") for s in sides), *(F.sum(F.when(present, F.col(s)).otherwise(0)).alias(f"{s}_present") for s in sides)).collect()}
    size = lambda place, name: totals[place][name] if place in totals else 0
    table, before = [], dict.fromkeys(sides, 0)
    for place, feature in enumerate(features):
        rows, there = ([size(place, f"{s}_{part}") for s in sides] for part in ("rows", "present"))
        table.append((place, feature, *rows, *(1 - t / r if r else None for t, r in zip(there, rows)), *there, *before.values()))
        before = {s: before[s] + t for s, t in zip(sides, there)}
    summary = counted.sparkSession.createDataFrame(table, (
        "place INT, feature STRING, trip_rows BIGINT, request_rows BIGINT, trip_missing DOUBLE, request_missing DOUBLE, "
        "trip_all BIGINT, request_all BIGINT, trip_before BIGINT, request_before BIGINT"))
    share = lambda side: (F.col(side) - F.col(f"{side}_before")) / F.col(f"{side}_all")
    distances = (running_sums(counted.where(present), ["place", "value"], list(sides))
                 .join(F.broadcast(summary.where("trip_all > 0 and request_all > 0")), "place")
                 .groupBy("place").agg(F.max(F.abs(share("trip") - share("request"))).alias("distance")))
    return summary.join(distances, "place", "left").select("feature", "trip_rows", "request_rows", "trip_missing", "request_missing", "distance")


def score_drift(predictions: DataFrame, labelled: DataFrame, label: str) -> DataFrame:
    """Per week and stratum of the training labels: how many predictions fall into it, and how many train rows.

    ``predictions`` has arrival_week and prediction; ``labelled`` has the label, stratum and split of the training table.  A prediction
    belongs to the highest stratum whose lowest label it reaches, or to the lowest stratum if it reaches none.
    Every week that occurs has a row for each stratum, empty ones too.
    """
    strata = labelled.groupBy("stratum").agg(F.min(label).alias("lowest"), F.count_if(F.col("split") == "train").alias("train")) \
                     .orderBy("stratum").collect()  # ten at most
    if not strata:
        schema = ("arrival_week DATE, stratum INT, lowest_label INT, trips BIGINT, week_trips BIGINT, share DOUBLE, "
                  "train_trips BIGINT, train_share DOUBLE")
        return labelled.sparkSession.createDataFrame([], schema)
    train = sum(s["train"] for s in strata)
    reached = reduce(lambda found, s: F.when(F.col("prediction") >= s["lowest"], s["stratum"]).otherwise(found),
                     strata[1:], F.lit(strata[0]["stratum"]))
    weeks = predictions.withColumn("_in", reached).groupBy("arrival_week").agg(
        F.count("*").alias("week_trips"), *(F.count_if(F.col("_in") == s["stratum"]).alias(f"_{s['stratum']}") for s in strata))
    bins = F.array(*(F.struct(F.lit(s["stratum"]).cast("int").alias("stratum"), F.lit(s["lowest"]).cast("int").alias("lowest_label"),
                              F.col(f"_{s['stratum']}").alias("trips"), F.lit(s["train"]).cast("long").alias("train_trips")) for s in strata))
    return weeks.select("arrival_week", "week_trips", F.inline(bins)).select(
        "arrival_week", "stratum", "lowest_label", "trips", "week_trips", (F.col("trips") / F.col("week_trips")).alias("share"),
        "train_trips", (F.col("train_trips") / F.lit(train)).alias("train_share"))
