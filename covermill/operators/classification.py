"""Impute missing labels from each row's terms with a naive Bayes classifier."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    log1p,
    md5,
    min_by,
    struct,
    to_json,
    unhex,
)

from covermill.operators.joins import lookup_join
from covermill.workspace import materialize, materialize_with_metrics

# One in this many labelled rows is held out from training to measure accuracy.
HOLD_OUT_EVERY = 5


@dataclass(frozen=True)
class LabelImputationResult:
    """Predictions, with the held-out accuracy of the model and of a majority-class baseline."""

    predictions: DataFrame
    held_out_rows: int
    accuracy: float | None
    baseline_accuracy: float | None


def _predict_labels(
    training: DataFrame, label_stats: DataFrame, inputs: DataFrame
) -> DataFrame:
    """Return the ``predicted`` label for each input that has a known term, keyed by its feature hash ``question``.

    Each label's term frequencies are smoothed towards the overall frequencies. The score then decomposes into one
    component per term observed with the label and one that depends only on the number of known terms. This keeps
    the model as sparse as the training data, so rare labels add little cost.
    """
    by_term_and_label = training.select(
        "label", "count", explode("terms").alias("term")
    ).groupBy("term", "label")
    term_window = Window.partitionBy("term")
    term_counts, metrics = materialize_with_metrics(
        by_term_and_label.agg(F.sum("count").alias("together")).withColumns(
            {
                "anywhere": F.sum("together").over(term_window),
                "term_share": 1 / count("*").over(term_window),
            }
        ),
        vocabulary=expr("greatest(round(sum(term_share)), 1)"),
        occurrences=expr("greatest(sum(together), 1)"),
    )
    smoothing = metrics["vocabulary"]
    gain = log1p(
        col("together") / col("anywhere") * (metrics["occurrences"] / smoothing)
    )
    term_weights = term_counts.select("term", "label", "term_share", gain.alias("gain"))

    matched = lookup_join(
        inputs.select("question", explode("terms").alias("term")),
        term_weights,
        ["term"],
    )
    sums = matched.groupBy("question", "label").agg(
        F.sum("gain").alias("gain"), F.sum("term_share").alias("term_share")
    )
    sums = sums.withColumn(
        "known_terms", F.sum("term_share").over(Window.partitionBy("question"))
    )
    score = (
        log("rows")
        + col("gain")
        - col("known_terms") * log1p(col("occurrences") / smoothing)
    )
    scored = lookup_join(sums, label_stats, ["label"], costly_facts=True)
    return scored.groupBy("question").agg(
        min_by("label", struct(-F.round(score, 9), "label")).alias("predicted")
    )


def impute_labels(
    df: DataFrame, id_col: str, terms: Column, default: str | None = None
) -> LabelImputationResult:
    """Predict ``label`` for unlabelled rows and for a held-out subset of labelled rows.

    ``df`` contains ``id_col``, ``label`` and the feature columns used to build the array ``terms``. The
    predictions contain ``id_col``, ``held_out`` and ``predicted``, which is ``default`` if there is no
    training data. The holdout split is based on the id, so runs are reproducible.

    The model is multinomial naive Bayes, stored as a table to support any number of terms and labels. Identical
    examples are processed once in training and prediction. Examples with no known term get the majority label.
    """
    examples = df.withColumn(
        "held_out", isnotnull("label") & (col(id_col) % HOLD_OUT_EVERY == 0)
    )
    feature_cols = [name for name in df.columns if name not in (id_col, "label")]
    terms = array_distinct(terms)
    example_counts = (
        examples.filter("label IS NOT NULL AND NOT held_out")
        .groupBy("label", *feature_cols)
        .count()
    )
    training = materialize(
        example_counts.select("label", "count", terms.alias("terms"))
    )
    label_aggs = expr("sum(count) AS rows"), expr(
        "sum(count * array_size(terms)) AS occurrences"
    )
    label_stats, label_metrics = materialize_with_metrics(
        training.groupBy("label").agg(*label_aggs),
        label=expr("min_by(label, struct(-rows, label))"),
    )
    majority_label = lit(
        default if label_metrics["label"] is None else label_metrics["label"]
    ).cast("string")

    to_predict = examples.filter("label IS NULL OR held_out")
    to_predict = to_predict.withColumn(
        "question", unhex(md5(to_json(struct(*feature_cols))))
    )
    inputs = (
        to_predict.select("question", *feature_cols)
        .distinct()
        .select("question", terms.alias("terms"))
    )
    predicted_labels = materialize(_predict_labels(training, label_stats, inputs))
    joined = lookup_join(
        to_predict.drop(*feature_cols), predicted_labels, ["question"], "left"
    )
    predictions = joined.withColumn("predicted", coalesce("predicted", majority_label))
    materialized, holdout_metrics = materialize_with_metrics(
        predictions.select(id_col, "held_out", "predicted", "label"),
        held_out_rows=count("label"),
        accuracy=expr("avg(int(predicted = label))"),
        baseline_accuracy=avg((majority_label == col("label")).cast("int")),
    )
    return LabelImputationResult(materialized.drop("label"), **holdout_metrics)
