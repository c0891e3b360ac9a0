"""The boosted-tree regression model and its training diagnostics.

The model is a ``PipelineModel``: a ``SQLTransformer`` that encodes missing
values, a ``VectorAssembler`` and a ``GBTRegressor``.  A feature equal to 0
or NULL (or NaN) counts as missing.  Spark's trees take no missing values,
so each feature gets two slots that hold the value when present and -1e30
or +1e30 when missing; a split on either slot can then send missing values
to the side that fits best ("missingness incorporated in attributes").  The
encoding is a pipeline stage, so it is saved and loaded with the model and
scoring always feeds the same input as training.

Parameters of the production model: squared error, 1000 rounds,
learning rate 0.01, depth 3, row sample 0.75, feature sample 0.8076, at
least 16 rows per leaf, seed 3451.  Spark fits each later tree to the
gradient of the squared error, twice the residual, so ``stepSize`` 0.005 is
a shrinkage of 0.01 on the residual.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscore.schemas import FEATURES, LABEL, TRIP_KEYS
from tripscore.session import checkpoint_dir

MISSING_LOW = -1e30
MISSING_HIGH = 1e30


@dataclass
class BoostParams:
    """Booster settings; defaults are the production model's."""

    rounds: int = 1000
    learning_rate: float = 0.01
    max_depth: int = 3
    row_sample: float = 0.75
    feature_sample: float = 0.8076
    min_rows_per_leaf: int = 16
    seed: int = 3451
    max_bins: int = 256
    checkpoint_interval: int = 10


@dataclass
class TrainedModel:
    """A fitted pipeline with the feature order it was trained on."""

    pipeline: PipelineModel
    features: list[str]
    params: BoostParams = field(default_factory=BoostParams)

    @property
    def booster(self) -> GBTRegressionModel:
        return next(s for s in self.pipeline.stages if isinstance(s, GBTRegressionModel))

    def prepare(self, df: DataFrame) -> DataFrame:
        """Run the encoding stages only (input of the booster)."""
        return PipelineModel(self.pipeline.stages[:self.pipeline.stages.index(self.booster)]).transform(df)


def missing_encoder(features: list[str]) -> SQLTransformer:
    """Two slots per feature: the value, or -1e30 / +1e30 when it is missing."""
    slots = []
    for f in features:
        present = f"CASE WHEN `{f}` = 0 OR isnan(`{f}`) THEN NULL ELSE CAST(`{f}` AS DOUBLE) END"
        slots.append(f"coalesce({present}, {MISSING_LOW}D) AS `{f}__lo`")
        slots.append(f"coalesce({present}, {MISSING_HIGH}D) AS `{f}__hi`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(slots)} FROM __THIS__")


def slot_columns(features: list[str]) -> list[str]:
    """Names of the two missing-value slots of each feature, in feature order."""
    return [s for f in features for s in (f"{f}__lo", f"{f}__hi")]


def slots_per_node(features: int, share: float) -> int:
    """How many slots a tree node draws, so that it sees about ``share`` of the features in at least one slot."""
    slots = 2 * features

    def seen(drawn: int) -> float:
        return 1 - (slots - drawn) * (slots - drawn - 1) / (slots * (slots - 1))

    return min(range(slots, 0, -1), key=lambda drawn: abs(seen(drawn) - share))


def build_pipeline(features: list[str] | None = None, params: BoostParams | None = None,
                   label: str = "label") -> Pipeline:
    """Unfitted pipeline: missing-value encoder, assembler, boosted trees."""
    feats = FEATURES if features is None else features
    p = params or BoostParams()
    gbt = GBTRegressor(
        featuresCol="model_input",
        labelCol=label,
        predictionCol="prediction",
        lossType="squared",
        maxIter=p.rounds,
        stepSize=p.learning_rate / 2.0,
        maxDepth=p.max_depth,
        subsamplingRate=p.row_sample,
        featureSubsetStrategy=str(slots_per_node(len(feats), p.feature_sample)),
        minInstancesPerNode=p.min_rows_per_leaf,
        maxBins=p.max_bins,
        seed=p.seed,
        # Depth-3 trees are cheap to ship to the tasks; caching node ids
        # would add an RDD update per level for nothing.
        cacheNodeIds=False,
        checkpointInterval=p.checkpoint_interval,
    )
    return Pipeline(stages=[
        missing_encoder(feats),
        VectorAssembler(inputCols=slot_columns(feats), outputCol="model_input"),
        gbt,
    ])


def training_tasks(rows: int) -> int:
    """Tasks for a training table: one for each 15,000 rows up to 12 tasks, and for each 100,000 once there are many.

    A boosting round runs six stages of so many tasks, and 15,000 rows take no longer than starting a task for them.
    """
    return max(1, min(-(-rows // 15_000), 12), -(-rows // 100_000))


def fit(train: DataFrame, features: list[str] | None = None, params: BoostParams | None = None,
        label: str = LABEL, before: Sequence[Transformer] = (), after: Sequence[Transformer] = ()) -> TrainedModel:
    """Fit on the labelled rows of ``train`` (label cast to DOUBLE).

    The fitted stages ``before`` make features and those ``after`` work on the prediction; both become part of the model,
    so that they are saved and loaded with it.
    """
    feats = FEATURES if features is None else list(features)
    p = params or BoostParams()
    spark = train.sparkSession
    checkpoint_dir(spark)  # lets the booster cut its lineage
    rows = train.where(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("double"))
    rows = PipelineModel(list(before)).transform(rows)
    # Boosting runs several small jobs per round over its input, so the rows are spread and materialised once.
    # Their places follow from the rows alone: the same data gives the same model on any number of cores.
    places = [c for c in TRIP_KEYS if c in rows.columns] + feats + ["label"]
    spread = (rows.repartition(training_tasks(rows.count()), *places).sortWithinPartitions(*places)
              .checkpoint(eager=True))
    pipeline = build_pipeline(feats, p).fit(spread)
    return TrainedModel(PipelineModel([*before, *pipeline.stages, *after]), feats, p)


def predict(model: TrainedModel | PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Model output for every row of ``df``: ``keep`` columns plus ``prediction``."""
    pm = model.pipeline if isinstance(model, TrainedModel) else model
    cols = TRIP_KEYS if keep is None else keep
    return pm.transform(df).select(*cols, F.col("prediction").cast("double"))


def learning_curve(model: TrainedModel, train: DataFrame, valid: DataFrame,
                   label: str = LABEL) -> DataFrame:
    """Train and valid RMSE of the model truncated to each of its rounds.

    ``evaluateEachIteration`` scores every prefix of the ensemble in one pass
    over the rows and returns the mean squared error per round.
    """
    data = [(i + 1, *both) for i, both in enumerate(zip(rmse_per_round(model, train, label), rmse_per_round(model, valid, label)))]
    return train.sparkSession.createDataFrame(data, "round INT, train_rmse DOUBLE, valid_rmse DOUBLE")


def rmse_per_round(model: TrainedModel, df: DataFrame, label: str = LABEL) -> list[float | None]:
    """RMSE on the labelled rows of ``df`` after each round; NULLs without rows."""
    rows = df.where(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("double"))
    if rows.isEmpty():
        return [None] * model.booster.getNumTrees
    return [float(m) ** 0.5 for m in model.booster.evaluateEachIteration(model.prepare(rows), "squared")]


def patience_stop(valid_rmse: list[float | None], patience: int | None = 10) -> tuple[int, int, float | None]:
    """(best_round, stopped_round, best_rmse) under a patience rule.

    Stops at the first round k whose lowest value so far was first reached
    at round k - patience; otherwise at the last round.  The best round is
    the earliest round with the lowest value up to the stop.
    """
    rounds = len(valid_rmse)
    best_k, best_v = None, None
    stopped = rounds
    for k, v in enumerate(valid_rmse, start=1):
        if v is not None and (best_v is None or v < best_v):
            best_k, best_v = k, v
        if patience is not None and best_k is not None and k - best_k == patience:
            stopped = k
            break
    return (best_k or stopped), stopped, best_v


def first_rounds(model: TrainedModel, train: DataFrame, rounds: int) -> TrainedModel:
    """The model of the first ``rounds`` boosting rounds of ``model``: its first trees with their weights, not fitted again."""
    whole = model.booster
    if rounds >= whole.getNumTrees:
        return model
    fitted = whole._java_obj
    shorter = whole._copyValues(GBTRegressionModel(train.sparkSession._jvm.org.apache.spark.ml.regression.GBTRegressionModel(
        fitted.uid(), fitted.trees()[:rounds], fitted.treeWeights()[:rounds], fitted.numFeatures())))
    shorter._set(maxIter=rounds)
    stages = [shorter if stage is whole else stage for stage in model.pipeline.stages]
    return TrainedModel(PipelineModel(stages), model.features, replace(model.params, rounds=rounds))


def fit_early_stopped(train: DataFrame, valid: DataFrame, features: list[str] | None = None, params: BoostParams | None = None,
                      patience: int | None = 10, first_try: int = 32) -> TrainedModel:
    """The model of the full fit's best round under the patience rule.

    Spark draws each round's rows and features from the seed and the round number alone, so a shorter fit has the same first
    trees.  ``first_try`` rounds are fitted first, and all of them only if the patience has not run out by then.  Without rows
    to validate on, or with patience off, all rounds are kept.
    """
    p = params or BoostParams()
    if patience is None or valid.isEmpty():
        return fit(train, features, p)
    for rounds in sorted({min(first_try, p.rounds), p.rounds}):
        model = fit(train, features, replace(p, rounds=rounds))
        best, stopped, _ = patience_stop(rmse_per_round(model, valid), patience)
        if stopped - best == patience:
            break
    return first_rounds(model, train, best)
