"""Mix data sources to target weights using only DataFrame functions.

Each source is assigned a word budget. Its documents are sampled in a deterministic pseudo-random
order, over multiple epochs if needed, until the budget is met exactly. Only keys and sizes are
sorted. Texts are selected in place by comparing each row's sort key with its source's cutoff key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossdock.llm.frames import require
from crossdock.operators.joins import skew_join
from crossdock.operators.partitions import repartition_if_small, get_target_partitions
from crossdock.operators.sequence import number_sorted
from crossdock.storage import materialize, materialize_with_count

# Either a mapping of source to weight (None is the null source; unlisted sources get 0), or a
# sequence of weights cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_BAND_BITS = 6
_SORT_COLUMNS = ("key", "text_hash")

_SPACE = r"[\x20\x09-\x0D]"
_NO_SPACE = r"[^\x20\x09-\x0D]"


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row of ``documents``.

    A budget of ``total_share`` times the total word count is split across sources by weight. Each
    target is capped at ``max_epochs`` times the source's size, and the excess is iteratively
    redistributed to the remaining sources.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, ``taken``
    (including repeats), ``source``, and ``words_before`` (the document's word offset within its
    source). The words taken from a source sum to its rounded target, and at most one document per
    source is truncated.

    A null text has size 0 and is never sampled. A null source is treated like any other. Duplicate
    rows and rows with null ids count as separate documents; rows sharing an id are ordered by text
    hash. Texts of any length are counted in full, extra columns are ignored, and empty input
    returns an empty plan.
    """
    return _with_offsets_and_budgets(
        documents, weights, total_share, max_epochs, seed
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        _words_taken(),
        "origin.source",
        "words_before",
    )


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, emitting a row once per epoch that samples it.

    All columns are preserved, except that the ``text`` at a source's cutoff is truncated after the
    last sampled word. Texts are shuffled only if there are too many sources for a broadcast join.
    """
    cutoffs = _find_cutoffs(
        _with_offsets_and_budgets(documents, weights, total_share, max_epochs, seed)
    )
    non_blank = documents.filter(F.col("text").rlike(_NO_SPACE))
    keyed = non_blank.select(*_sort_keys(seed), F.struct("*").alias("row"))

    sort_key = F.struct(*_SORT_COLUMNS)
    cutoff_key = F.col("cut")
    source_cutoffs = cutoffs.select("origin", "epochs", sort_key.alias("cut"))
    n_copies = (F.col("epochs") + (sort_key < cutoff_key).cast("int")).cast("int")
    untruncated = skew_join(keyed, source_cutoffs, ["origin"]).filter(
        sort_key != cutoff_key
    )
    untruncated = untruncated.select(
        "row", F.explode(F.array_repeat(F.lit(0), n_copies))
    ).select("row")
    return untruncated.union(
        _replicate_cutoff_rows(skew_join(keyed, cutoffs, ["origin", *_SORT_COLUMNS]))
    ).select("row.*")


def _sort_keys(seed: int) -> list[Column]:
    # Wrap the source in a struct to make it a null-safe join key.
    return [
        F.struct("source").alias("origin"),
        F.xxhash64("doc_id", F.lit(seed)).alias("key"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _words_taken() -> Column:
    return F.expr(
        "size * epochs + least(size, greatest(rest - words_before, 0))"
    ).alias("taken")


def _find_cutoffs(offsets: DataFrame) -> DataFrame:
    """Find the first document that each non-empty source's final epoch does not sample in full.

    If that document has duplicates, ``words_before`` is the offset of the first one.
    """
    key_columns = ["origin", *_SORT_COLUMNS]
    window = Window.partitionBy("range", "origin").orderBy(*_SORT_COLUMNS)
    duplicate_index = F.row_number().over(window) - F.rank().over(window)
    indexed = offsets.withColumn("earlier_copies", duplicate_index)
    cutoffs = indexed.filter(
        "words_before <= rest AND rest < words_before + size"
    ).selectExpr(
        *key_columns,
        "size",
        "epochs",
        "rest",
        "words_before - earlier_copies * size AS words_before",
    )
    return materialize(cutoffs.hint("rebalance"), "cuts")


def _replicate_cutoff_rows(cutoff_rows: DataFrame) -> DataFrame:
    """Emit each ``row`` once per epoch that samples it, truncating the last copy if needed."""
    duplicate_index = (
        F.row_number().over(Window.partitionBy("origin").orderBy(*_SORT_COLUMNS)) - 1
    )
    plan = cutoff_rows.withColumn(
        "words_before", F.col("words_before") + duplicate_index * F.col("size")
    )
    remaining_words = F.explode(F.sequence("taken", F.lit(1), -F.col("size"))).alias(
        "words"
    )
    copies = (
        plan.select("row", "size", _words_taken())
        .filter("taken > 0")
        .select("row", "size", remaining_words)
    )
    words_with_spaces = F.split("row.text", f"(?<={_NO_SPACE})(?={_SPACE})")
    truncated_text = F.array_join(
        F.slice(words_with_spaces, 1, F.col("words").cast("int")), ""
    )
    text = F.when(F.col("words") < F.col("size"), truncated_text).otherwise(
        F.col("row.text")
    )
    return copies.select(F.col("row").withField("text", text).alias("row"))


def _with_offsets_and_budgets(
    documents: DataFrame,
    weights: Weights,
    total_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Compute each row's sort keys, size and word offset, along with its source's budget.

    The budget is expressed as a number of full ``epochs`` plus a remainder of ``rest`` words.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    require(
        bool(weight_values) and min(weight_values) >= 0,
        "weights are needed, and none may be negative",
    )
    require(
        total_share >= 0 and max_epochs >= 1, "total_share or max_epochs is too small"
    )
    projected = repartition_if_small(documents.select("doc_id", "text", "source"))
    word_count = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(f"{_NO_SPACE}+"))
    doc_sizes = projected.select(
        "doc_id", *_sort_keys(seed), word_count.cast("bigint").alias("size")
    )
    doc_sizes, n_rows = materialize_with_count(doc_sizes, "sized", F.lit(True))
    sources = _with_targets(
        _compute_source_weights(doc_sizes, weights), total_share, max_epochs
    )
    n_ranges = F.ceil(
        F.col("rows") * get_target_partitions(documents.sparkSession) / max(n_rows, 1)
    )
    sources = sources.select(
        "origin", "source_size", "target", n_ranges.alias("ranges")
    )

    offsets = _with_prefix_sums(skew_join(doc_sizes, sources, ["origin"]))
    budget = "CAST(round(target) AS bigint)"
    epoch_size = "greatest(source_size, 1)"
    return offsets.selectExpr(
        "*", f"{budget} div {epoch_size} AS epochs", f"{budget} % {epoch_size} AS rest"
    )


def _compute_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    source_name = F.col("origin.source")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source_name.eqNullSafe(key), float(value))
            for key, value in weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    else:
        sources = number_sorted(sources, [source_name.asc_nulls_last()], "rank")
        weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
        weight = F.get(F.lit([float(value) for value in weights]), weight_index)
    return materialize(sources.withColumn("weight", weight), "sources")


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until no new cap is hit."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap, level = size * max_epochs, 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum(size) * total_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * level)
            )
        level = next_level


def _with_prefix_sums(df: DataFrame) -> DataFrame:
    """Add per-source prefix sums in key order, sorting only one key range per window partition.

    Keys are uniformly distributed, so equal-width ranges are balanced without sampling.
    """
    high_bits = F.shiftright("key", 32) + 2**31
    with_range = df.withColumn("range", F.shiftright(high_bits * F.col("ranges"), 32))

    def exclusive_prefix_sum(partition_cols: Sequence[str], *order_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    def sum_sizes(sizes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return sizes.groupBy(*group_cols).agg(F.sum("size").alias("size"))

    # Large sources have many ranges, so range totals are aggregated again into bands.
    range_keys = ["range", "origin"]
    band_keys = ["band", "origin"]
    range_totals = sum_sizes(with_range, range_keys).withColumn(
        "band", F.shiftright("range", _BAND_BITS)
    )
    band_start = exclusive_prefix_sum(["origin"], "band").alias("start")
    band_offsets = sum_sizes(range_totals, band_keys).select(*band_keys, band_start)
    range_start = (F.col("start") + exclusive_prefix_sum(band_keys, "range")).alias(
        "start"
    )
    range_offsets = materialize(
        range_totals.join(band_offsets, band_keys).select(*range_keys, range_start),
        "starts",
    )
    words_before = F.col("start") + exclusive_prefix_sum(range_keys, *_SORT_COLUMNS)
    return with_range.join(range_offsets, range_keys).withColumn(
        "words_before", words_before
    )
