"""A naive Bayes classifier over the character n-grams of short names.

The model is stored as a DataFrame, so there is no limit on vocabulary size or number of classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossdock.functions.text import distinct_ngrams
from crossdock.operators.joins import skew_join
from crossdock.operators.partitions import repartition_if_small
from crossdock.storage import materialize

NGRAM_SIZES = (2, 3)

# Appended to each name so that suffixes get their own n-grams.
_BOUNDARY_MARKER = "\x00"

# Pseudo-count added to each n-gram, distributed in proportion to the class priors.
SMOOTHING = 20.0

# Weights are summed as integer multiples of this unit so that summation order can't affect ties.
_WEIGHT_RESOLUTION = 1e-6


def _explode_ngrams(name_col: str) -> Column:
    """Explode a name into its distinct n-grams, plus the empty n-gram used for the class prior."""
    return F.explode_outer(
        distinct_ngrams(F.concat(name_col, F.lit(_BOUNDARY_MARKER)), 0, *NGRAM_SIZES)
    )


def fit_name_classifier(
    training_df: DataFrame, name_col: str, label_col: str
) -> DataFrame:
    """Train a model to predict ``label_col`` from ``name_col``: ``gram``, ``label``, ``weight``.

    A weight is the log likelihood ratio of an n-gram under a label, relative to a label that never
    occurred with it. Unseen pairs therefore have zero weight and need no row.
    """
    counts_df = materialize(
        training_df.select(
            _explode_ngrams(name_col).alias("gram"), F.col(label_col).alias("label")
        )
        .groupBy("gram", "label")
        .count(),
        "grams",
    )
    class_counts_df = counts_df.filter(F.col("gram") == "")
    total = class_counts_df.agg(F.sum("count")).scalar()
    priors_df = class_counts_df.select("label", (F.col("count") / total).alias("share"))
    log_ratio = F.log1p(F.col("count") / (SMOOTHING * F.col("share")))
    weight = F.when(F.col("gram") == "", F.log("share")).otherwise(log_ratio)
    weights_df = skew_join(counts_df, priors_df, ["label"]).select(
        "gram", "label", (weight / _WEIGHT_RESOLUTION).cast("bigint").alias("weight")
    )
    return materialize(weights_df, "model")


def classify_names(
    names_df: DataFrame, name_col: str, model_df: DataFrame
) -> DataFrame:
    """Return the most likely ``label`` and its ``confidence`` for each distinct name."""
    ngrams_df = repartition_if_small(names_df.select(name_col).distinct()).withColumn(
        "gram", _explode_ngrams(name_col)
    )
    scores_df = (
        skew_join(ngrams_df, model_df, ["gram"])
        .groupBy(name_col, "label")
        .agg((F.sum("weight") * _WEIGHT_RESOLUTION).alias("score"))
    )
    odds = F.exp(F.col("score") - F.max("score").over(Window.partitionBy(name_col)))
    return (
        scores_df.withColumn("odds", odds)
        .groupBy(name_col)
        .agg(
            F.min_by("label", F.struct(-F.col("score"), "label")).alias("label"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
