"""Document-level toxicity scoring with a recurrent network trained on a bounded sample."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.llm.batches import iter_text_ranges
from crossdock.llm.frames import (
    document_identity,
    limit_arrow_batch_size,
    require,
    text_bytes,
)
from crossdock.llm.toxicity_model import (
    ModelOptions,
    ToxicityModel,
    fit,
    drop_near_duplicates,
)
from crossdock.operators.partitions import repartition_if_small
from crossdock.sources.literals import create_local_df
from crossdock.storage import materialize

THRESHOLD = 0.5

_SLICE_BYTES = 2 << 20


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    options: ModelOptions = ModelOptions(),
    *,
    texts_per_label: int = 3000,
    bytes_per_label: int = 12 * 2**20,
    skip_near_copies: bool = True,
) -> ToxicityModel:
    """Train the model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The training sample is bounded: for each label, distinct texts are selected in hash order,
    subject to the ``texts_per_label`` and ``bytes_per_label`` limits. Texts are never truncated.
    With ``skip_near_copies``, a sampled text is dropped if it is a near-duplicate of an earlier
    one with the same label.

    Null labels, null ids and empty texts are ignored. A text with both labels counts as toxic.
    Without toxic examples, the model rejects nothing.
    """
    require(
        0 < options.window_stride <= options.window_words,
        "windows must leave no word out",
    )
    sizes_df = documents.select(
        document_identity(), F.octet_length("text").alias("bytes")
    )
    valid_labels_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    labelled_df = (
        sizes_df.select("identity.*", "bytes")
        .filter("bytes > 0")
        .join(valid_labels_df, "doc_id")
    )
    deduplicated_df = labelled_df.groupBy("text_hash", "bytes").agg(
        F.max("toxic").alias("toxic")
    )
    texts_df = materialize(deduplicated_df, "labelled")

    selected = []
    for toxic in (False, True):
        remaining_bytes = bytes_per_label
        candidates_df = (
            texts_df.filter(F.col("toxic") == toxic)
            .orderBy("text_hash")
            .limit(texts_per_label)
        )
        for row in candidates_df.collect():
            if row.bytes <= remaining_bytes:
                remaining_bytes -= row.bytes
                selected.append((row.text_hash, toxic))

    selected_df = create_local_df(
        documents.sparkSession, selected, "text_hash bigint, toxic boolean"
    )
    hashed_df = documents.select(F.xxhash64("text").alias("text_hash"), text_bytes())
    sample = (
        hashed_df.join(F.broadcast(selected_df), "text_hash")
        .distinct()
        .toArrow()
        .sort_by("text_hash")
    )
    examples = sample["text"].to_pylist(), sample["toxic"].to_pylist()
    return fit(
        *drop_near_duplicates(*examples) if skip_near_copies else examples, options
    )


def toxicity_score_column(model: ToxicityModel, column: str = "text") -> Column:
    """Score a text column from 0 to 1. Every window is scored, regardless of text length."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for start, end in iter_text_ranges(texts, _SLICE_BYTES):
            scores[start:end] = model.scores(texts[start:end].to_pylist())
        return pa.array(scores)

    # Mark the expensive UDF as nondeterministic so the optimizer won't duplicate it or push it
    # below a shuffle.
    return score.asNondeterministic()(text_bytes(column))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row. The score depends only on ``text``.

    A text that is null or has no words scores 0. Null ids are preserved, duplicate rows are each
    scored, extra columns are ignored, and empty input produces empty output.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts_df = repartition_if_small(documents.select("doc_id", "text"))
    return texts_df.select("doc_id", toxicity_score_column(model).alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose :func:`score_toxicity` is below ``threshold``, preserving all columns."""
    limit_arrow_batch_size(documents.sparkSession)
    return repartition_if_small(documents).filter(
        toxicity_score_column(model) < threshold
    )
