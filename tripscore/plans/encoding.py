"""Model stages for text: levels of text features, and labels of a text target.  They are saved inside the model."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_codes(train: DataFrame, column: str, code: str) -> list[Transformer]:
    """Stages that number the texts of ``column`` from 1, in ascending order of those that ``train`` holds.

    NULL and texts that ``train`` lacks get a NULL code.  The levels are part of the model: every task that scores holds them all.
    """
    levels = [r[0] for r in train.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column).collect()]
    if not levels:
        return [SQLTransformer(statement=f"SELECT *, CAST(NULL AS INT) AS `{code}` FROM __THIS__")]
    index = f"{code}__index"
    return [StringIndexerModel.from_labels(levels, column, index, "keep"),
            SQLTransformer(statement=f"SELECT *, CASE WHEN `{index}` < {len(levels)} THEN CAST(`{index}` AS INT) + 1 END AS `{code}` FROM __THIS__")]


def logical_code(column: str, code: str) -> Transformer:
    """A stage that turns true and false into 1 and 0."""
    return SQLTransformer(statement=f"SELECT *, CAST(`{column}` AS DOUBLE) AS `{code}` FROM __THIS__")


def nearest_label(labels: list[str], out: str = "predicted_label") -> list[Transformer]:
    """Stages that turn a prediction into the label with the nearest code (0, 1, ... in the order of ``labels``), the lower one on a tie."""
    nearest = f"CAST(greatest(0, least({len(labels) - 1}, ceil(prediction - 0.5D))) AS DOUBLE)"
    return [SQLTransformer(statement=f"SELECT *, {nearest} AS `{out}__code` FROM __THIS__"),
            IndexToString(inputCol=f"{out}__code", outputCol=out, labels=labels)]
