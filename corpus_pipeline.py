"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve their input columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.llm import queries
from crossdock.llm.decontamination import drop_contaminated
from crossdock.llm.frames import compute_and_checkpoint
from crossdock.llm.mixing import mix_documents
from crossdock.llm.packing import write_packed_sequences
from crossdock.llm.simhash import drop_near_duplicates
from crossdock.llm.tokenizing import read_tokenizer
from crossdock.llm.toxicity import drop_toxic, train_toxicity
from crossdock.storage import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Long texts are
    not truncated, other columns pass through regardless of name, and empty input gives empty
    output.
    """
    labelled_df = queries.table(spark, sf_dir, "documents")
    return drop_toxic(
        docs, train_toxicity(labelled_df, queries.load_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each SimHash group.

    Texts without words form a single group, and duplicate rows collapse to one. Long texts are not
    truncated, other columns pass through regardless of name, and empty input gives empty output.
    """
    return drop_near_duplicates(docs, **queries.NEAR_DUPLICATE_OPTIONS)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Long texts are
    not truncated, other columns pass through regardless of name, and empty input gives empty
    output.
    """
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of words.

    Texts without words are dropped, a null source is treated as its own source, and duplicate rows
    are counted separately. Long texts are not truncated, other columns pass through regardless of
    name, and empty input gives empty output.
    """
    mixed_df = mix_documents(docs, **queries.MIX_OPTIONS)
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the token ids into sequences.

    A null or empty text produces only the end token, and long texts are split without losing
    tokens. Chunks of equal length are packed in input order, other columns are ignored, and empty
    input gives no sequences.
    """
    tokenizer = read_tokenizer(queries.PACKING_TOKENIZER)
    output_dir = new_scratch_path(spark, "sequences")
    return write_packed_sequences(
        docs, tokenizer, output_dir, length=queries.SEQUENCE_LENGTH
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage's output is checkpointed to shared storage, so losing an executor never triggers
    recomputation of an earlier stage.
    """
    docs = queries.table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = compute_and_checkpoint(spark, name, partial(stage, spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
