"""Token counting with a persistent cache keyed by text digest and tokenizer version."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock import storage
from crossdock.llm.batches import iter_text_slices
from crossdock.llm.frames import Batches, map_batches, cache_per_worker
from crossdock.llm.tokenizing import TokenizerFile
from crossdock.operators.joins import skew_join
from crossdock.operators.partitions import get_shuffle_partitions
from crossdock.sources.literals import create_local_df

_COUNT_SCHEMA = "digest binary, n_tokens bigint"


class TokenCountCache:
    """Token counts for one tokenizer version, stored in ``folder/tokenizer=DIGEST/batch=ID``.

    Batches are written atomically. Concurrent jobs may write duplicate entries for the same text.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tokenizer: TokenizerFile
    ) -> None:
        storage.require_safe_overwrite(spark, folder, "tokenizer")
        self.spark = spark
        self.path = f"{folder}/tokenizer={tokenizer.version_digest()}"

    def counts(self) -> DataFrame:
        if not any(storage.list_visible_names(self.spark, self.path)):
            return create_local_df(self.spark, [], _COUNT_SCHEMA)
        return (
            self.spark.read.schema(_COUNT_SCHEMA)
            .parquet(self.path)
            .select("digest", "n_tokens")
        )

    def append(self, counts: DataFrame) -> None:
        storage.write_if_absent(counts, f"{self.path}/batch=b{uuid.uuid4().hex}")


def count_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    cache_folder: str,
    *,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cached`` for every input row.

    Each text is normalized and looked up in the cache by its SHA-256 digest. Cache misses are
    deduplicated and tokenized, and their counts are appended to the cache. If there are no misses,
    no text is shuffled or sent to Python workers.

    Null text is treated as empty and has no tokens. ``normalise`` can apply further normalization,
    in which case byte and token counts refer to its output. Long text is never truncated. Rows with
    null or duplicate ids are counted like any other, other columns are ignored, and empty input
    yields empty output.
    """
    cache = TokenCountCache(documents.sparkSession, cache_folder, tokenizer)
    text = F.col("text").cast("string")
    normalized_text = F.coalesce(
        normalise(text) if normalise else text, F.lit("")
    ).cast("binary")
    texts = documents.select("doc_id", normalized_text.alias("text")).withColumns(
        {"digest": F.unhex(F.sha2("text", 256)), "holder": F.xxhash64("doc_id")}
    )
    n_bytes = F.length("text").cast("bigint").alias("n_bytes")
    digests = storage.materialize(
        texts.select("doc_id", "digest", "holder", n_bytes), "digests"
    )

    distinct_digests = digests.groupBy("digest").agg(F.min("holder").alias("holder"))
    uncached_digests = distinct_digests.join(cache.counts(), "digest", "left_anti")
    misses, n_misses = storage.materialize_with_count(
        uncached_digests, "misses", F.lit(True)
    )
    if n_misses:
        cache.append(
            _compute_token_counts(_deduplicate_cache_misses(texts, misses), tokenizer)
        )

    cache_entries = (
        cache.counts()
        .join(distinct_digests, "digest", "left_semi")
        .dropDuplicates(["digest"])
    )
    counts = cache_entries.join(misses, "digest", "left").select(
        "digest", "n_tokens", F.isnull("holder").alias("cached")
    )
    with_counts = skew_join(digests, storage.materialize(counts, "counts"), ["digest"])
    return with_counts.select("doc_id", "n_bytes", "n_tokens", "cached")


def _deduplicate_cache_misses(texts: DataFrame, misses: DataFrame) -> DataFrame:
    """Return one row per uncached text. Adding ``holder`` to the join key avoids duplicate skew."""
    join_keys = ["holder", "digest"]
    uncached_texts = texts.select(*join_keys, "text").join(
        misses, join_keys, "left_semi"
    )
    return uncached_texts.repartition(
        get_shuffle_partitions(texts.sparkSession), *join_keys
    ).dropDuplicates(join_keys)


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    get_encoder = cache_per_worker(texts.sparkSession, tokenizer.encoder)

    def count_batch_tokens(batches: Batches) -> Iterator[list]:
        for batch in iter_text_slices(batches):
            yield [batch["digest"], np.diff(get_encoder().encode(batch["text"])[1])]

    schema = {"digest": pa.binary(), "n_tokens": pa.int64()}
    return map_batches(texts.select("digest", "text"), count_batch_tokens, schema)
