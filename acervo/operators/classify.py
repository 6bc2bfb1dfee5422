"""Fill the standardised class of decisions stored in the older layout.

A count-based classifier learned with Spark aggregations: for each evidence
column (class description, then class code) the model keeps the most frequent
standardised class among the labelled rows with that value (ties by label).
A target takes the answer of the first evidence column whose value was seen
in training, else the most frequent label overall.  Training is one grouped
count per evidence column, so it scales with the number of distinct values,
and prediction is a join against those small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL = "classe_padronizada"
EVIDENCE = ("descricao_classe", "sigla_classe")


def labelled(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col(LABEL).isNotNull() & (F.col(LABEL) != ""))


def train(labelled_rows: DataFrame, evidence: tuple[str, ...] = EVIDENCE) -> dict[str, DataFrame]:
    """Per evidence column: (value, label) of the majority label; plus the overall majority."""
    model = {}
    for col in evidence:
        counts = labelled_rows.where(F.col(col).isNotNull()).groupBy(col, LABEL).agg(F.count(F.lit(1)).alias("n"))
        model[col] = counts.groupBy(col).agg(
            F.min_by(F.col(LABEL), F.struct(-F.col("n"), F.col(LABEL))).alias(f"_p_{col}"))
    return model


def overall_majority(labelled_rows: DataFrame) -> str | None:
    """The most frequent label (ties by label); one row reaches the driver."""
    top = labelled_rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("n").desc(), F.col(LABEL).asc()).first()
    return None if top is None else top[LABEL]


def predict(model: dict[str, DataFrame], targets: DataFrame, fallback: str | None,
            evidence: tuple[str, ...] = EVIDENCE) -> DataFrame:
    """(id, predicted_class) for every target row."""
    out = targets.select("id", *evidence)
    for col in evidence:
        out = out.join(model[col], col, "left")
    preds = [F.col(f"_p_{c}") for c in evidence] + [F.lit(fallback).cast("string")]
    return out.select("id", F.coalesce(*preds).alias("predicted_class"))


def fill_standard_class(decisions: DataFrame) -> DataFrame:
    """Predictions for the rows whose standardised class is NULL."""
    rows = labelled(decisions)
    return predict(train(rows), decisions.where(F.col(LABEL).isNull()), overall_majority(rows))
