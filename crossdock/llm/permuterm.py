"""Find spelling variants with a permuterm index (the sorted rotations of a vocabulary).

Each word is terminated and rotated: 'cart' gives 'cart$', 'art$c', 'rt$ca' and so on. Dropping the
last character of a rotation gives its *stem*, which represents the word with that character
deleted. The prefix range 'rt$c' therefore contains 'cart' and 'curt', which differ by a
substitution, and 'crt', which differs by a deletion. All words in a range are one edit apart, and a
range has at most one word per character of the alphabet, so there are no hot keys. A single scan of
a range gives each word's neighbour count and most frequent neighbour without enumerating pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate, islice
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossdock.llm.frames import Batches, compute_and_checkpoint, map_batches, require
from crossdock.operators.graphs import resolve_chains
from crossdock.operators.partitions import estimate_size_bytes, repartition_if_small

# ASCII letters plus the upper quarter of Latin-1.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"

TERMINATOR = "$"

# What a stem omits: nothing, a character, or a character equal to the preceding one.
_NOTHING, _CHARACTER, _REPEAT = range(3)

# Storing every rotation takes space quadratic in the word length. To avoid this, full blocks of
# this size at either end of the word are replaced by a SHA-256 hex digest, which is one block long.
_BLOCK_SIZE = 64

_ROTATION_SCHEMA = {
    "stem": pa.string(),
    "place": pa.int32(),
    "skips": pa.int8(),
    "rank": pa.int64(),
}
_ROWS_PER_BATCH = 50_000
_TARGET_FILE_BYTES = 16 * 2**20


def extract_word_occurrences(
    documents: DataFrame, letters: str = LATIN_LETTERS, *, slice_chars: int = 2**18
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``letters``, lowercasing A to Z.

    A word array uses many times the memory of its text, so long texts are first split at the next
    word boundary after every ``slice_chars`` characters, which does not affect the result. Null and
    empty texts produce no words, duplicate rows are not removed, null ids are preserved, and extra
    columns are ignored.
    """
    require(slice_chars > 0, "slice_chars must be positive")
    # Use possessive quantifiers, or Java's regex engine recurses at every change in character width.
    split_text = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{slice_chars}}}+[{letters}]*+"), 0
    )
    slices = F.when(F.octet_length("text") > slice_chars, split_text).otherwise(
        F.array("text")
    )
    lowercase_text = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lowercase_text, F.lit(f"[{letters}]+"), 0)
    texts = repartition_if_small(documents).select(
        "doc_id", F.explode(slices).alias("text")
    )
    return texts.select("doc_id", F.explode(words).alias("word"))


def group_variants(
    occurrences: DataFrame, *, min_length: int = 6, min_count: int = 5, ratio: float = 5
) -> DataFrame:
    """Map each word to its likely canonical spelling.

    ``occurrences`` has one row per occurrence of a ``word``. The vocabulary consists of words with
    at least ``min_length`` code points and ``min_count`` occurrences. Two words are neighbours if
    their Levenshtein distance in code points is exactly 1. Returns one row per vocabulary word:

    - ``n``, its occurrence count, and ``n_near``, its neighbour count;
    - ``form`` and ``form_n``: its most frequent neighbour (ties broken by code point order) and
      that word's count, if it is at least ``ratio`` times as frequent; otherwise null;
    - ``root``: the end of the chain of ``form`` links, or the word itself if ``form`` is null.

    Null words are skipped, duplicate rows are all counted, extra columns are ignored, and empty
    input produces empty output. Words can be any length; the cost per word is linear in its length.
    """
    require(ratio > 1, "a form must be more common than its variant")
    spark = occurrences.sparkSession

    def build_vocabulary() -> DataFrame:
        long_words = occurrences.select("word").filter(F.length("word") >= min_length)
        counts = (
            long_words.groupBy("word")
            .agg(F.count("*").alias("n"))
            .filter(F.col("n") >= min_count)
        )
        sorted_counts = counts.orderBy(F.desc("n"), "word")
        ranked = sorted_counts.withColumn("rank", F.monotonically_increasing_id())
        return _limit_partitions(ranked, made_from=long_words)

    vocabulary = compute_and_checkpoint(spark, "vocabulary", build_vocabulary)

    def assign_forms() -> DataFrame:
        candidates = vocabulary.selectExpr("rank AS nearest", "struct(word, n) AS form")
        joined = vocabulary.join(
            _find_similar_words(vocabulary).join(candidates, "nearest"), "rank", "left"
        )
        form = F.when(F.col("form.n") >= ratio * F.col("n"), F.col("form"))
        return _limit_partitions(
            joined.select("word", "n", "n_near", form.alias("form")), vocabulary
        )

    words = compute_and_checkpoint(spark, "forms", assign_forms)
    edges = words.filter("form IS NOT NULL").selectExpr(
        "word AS node", "form.word AS successor"
    )
    roots = resolve_chains(edges).selectExpr("node AS word", "last")
    return words.join(roots, "word", "left").selectExpr(
        "word",
        "form.word AS form",
        "coalesce(last, word) AS root",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "form.n AS form_n",
    )


def _limit_partitions(df: DataFrame, made_from: DataFrame) -> DataFrame:
    """Coalesce ``df`` based on the size of ``made_from``, regardless of the shuffle partition count."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        parallelism + min(estimate_size_bytes(made_from) // _TARGET_FILE_BYTES, 2**30)
    )


def _find_similar_words(vocabulary: DataFrame) -> DataFrame:
    """Return the neighbour count ``n_near`` and lowest neighbour rank ``nearest`` per ``rank``.

    Words without neighbours are omitted.
    """
    partition_cols = ["stem", "place"]
    rank = F.col("rank")
    skips = F.col("skips")
    words = repartition_if_small(vocabulary.select("word", "rank"))
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    stem_window = (
        Window.partitionBy(*partition_cols).orderBy(rank).rowsBetween(*unbounded_frame)
    )
    group_size = F.count("*").over(stem_window)
    n_exact, n_deletions = (
        F.count_if(skips == k).over(stem_window) for k in (_NOTHING, _CHARACTER)
    )
    # Deleting any character of a repeated run gives the same word, so count only the run's first.
    n_near = F.when(skips == _NOTHING, n_deletions).when(
        skips == _REPEAT, group_size - 1 - n_exact
    )
    first_rank, second_rank = (F.nth_value(rank, n).over(stem_window) for n in (1, 2))
    stem_stats = map_batches(words, _iter_rotation_batches, _ROTATION_SCHEMA).select(
        rank,
        n_near.otherwise(group_size - 1).alias("n_near"),
        F.when(rank == first_rank, second_rank).otherwise(first_rank).alias("nearest"),
    )
    aggregates = F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest")
    return stem_stats.filter("nearest IS NOT NULL").groupBy(rank).agg(*aggregates)


def _iter_rotation_batches(batches: Batches) -> Iterator[list]:
    rows = (
        (*rotation, rank)
        for batch in batches
        for word, rank in zip(batch["word"].to_pylist(), batch["rank"].to_pylist())
        for rotation in iter_rotation_stems(word)
    )
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield [list(column) for column in zip(*batch_rows)]


def iter_rotation_stems(word: str) -> Iterator[tuple[str, int, int]]:
    """Yield (stem, position, skip type) for each rotation, with and without its last character.

    The position distinguishes the terminator from the same character appearing in the word.
    """
    length = len(word)
    starts = range(0, length - _BLOCK_SIZE + 1, _BLOCK_SIZE)
    head_digests = _compute_prefix_digests(
        word[start : start + _BLOCK_SIZE] for start in starts
    )
    tail_digests = _compute_prefix_digests(
        word[length - start - _BLOCK_SIZE : length - start] for start in starts
    )
    head = None
    for position in range(length + 1):
        n_blocks, remainder = divmod(length - position, _BLOCK_SIZE)
        tail = (
            word[position : position + remainder] + tail_digests[n_blocks] + TERMINATOR
        )
        if position:
            is_repeat = position > 1 and word[position - 1] == word[position - 2]
            yield tail + head, position - 1, _REPEAT if is_repeat else _CHARACTER
        head = (
            head_digests[position // _BLOCK_SIZE]
            + word[position - position % _BLOCK_SIZE : position]
        )
        yield tail + head, position, _NOTHING


def _compute_prefix_digests(blocks: Iterator[str]) -> list[str]:
    """Return the chained digests of the first 0, 1, 2, ... blocks."""
    digests = accumulate(
        blocks,
        lambda acc, block: sha256((acc + block).encode()).hexdigest(),
        initial="",
    )
    return list(digests)
