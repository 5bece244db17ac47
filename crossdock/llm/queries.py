"""Queries that run each operator on a folder of tables with its production settings.

The folder contains ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` and
``conversations``, each as ``NAME.parquet``. See each operator's docstring for how it handles nulls
and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossdock.llm.conversations import repair_conversations, build_repair_report
from crossdock.llm.decontamination import find_leaks
from crossdock.llm.html_text import extract_main_text
from crossdock.llm.mixing import plan_mix
from crossdock.llm.neighbours import nearest_neighbours
from crossdock.llm.packing import write_packed_sequences
from crossdock.llm.permuterm import group_variants, extract_word_occurrences
from crossdock.llm.residual_packing import pack_pieces
from crossdock.llm.simhash import simhash_components
from crossdock.llm.suffix_arrays import remove_repeated_bytes
from crossdock.llm.suffix_trees import remove_repeated_words
from crossdock.llm.token_counts import count_tokens
from crossdock.llm.tokenizing import read_tokenizer
from crossdock.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from crossdock.sources.parquet import ParquetFolder
from crossdock.storage import new_scratch_path

# One vocabulary in two formats. The tiktoken format is faster and never encodes text as the end token.
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "byte_bpe_50k.tiktoken"
TOKEN_LIMIT = 1024
SEQUENCE_LENGTH = 2048
PACKING_OPTIONS = {"capacity": TOKEN_LIMIT, "end_id": 2}
NEAR_DUPLICATE_OPTIONS = {"shingle_words": 4, "radius": 4}
MIX_OPTIONS = {"weights": (5, 2, 1), "total_share": 1.5, "max_epochs": 2}


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return ParquetFolder(spark, source).read(name)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def load_training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Load the labels, excluding the 20% held out for classifier evaluation."""
    return table(spark, source, "labels").filter(~_is_held_out())


def token_counts(
    spark: SparkSession, source: str, cache: str | None = None
) -> DataFrame:
    """Count the tokens in each document. Pass a ``cache`` folder to reuse counts across runs."""
    documents = table(spark, source, "documents")
    tokenizer = read_tokenizer(COUNTING_TOKENIZER)
    counts = count_tokens(
        documents, tokenizer, cache or new_scratch_path(spark, "token-counts")
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = table(spark, source, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), 10)


def repeated_word_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate spans of at least 35 words and summarize the result for each document."""
    cleaned = remove_repeated_words(table(spark, source, "documents"), 35)
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the held-out labels."""
    documents = table(spark, source, "documents")
    scores = score_toxicity(
        documents, train_toxicity(documents, load_training_labels(spark, source))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash_components(
        table(spark, source, "documents"), **NEAR_DUPLICATE_OPTIONS
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_sequences(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Pack tokenized documents into training sequences and write them to the new folder ``output``."""
    documents = table(spark, source, "documents")
    tokenizer = read_tokenizer(PACKING_TOKENIZER)
    folder = output or new_scratch_path(spark, "sequences")
    return write_packed_sequences(documents, tokenizer, folder, length=SEQUENCE_LENGTH)


def repeated_byte_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate spans of at least 200 bytes and summarize the result for each document."""
    cleaned = remove_repeated_bytes(table(spark, source, "documents"), 200)
    summary_exprs = (
        "CAST(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    return cleaned.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Check each document for benchmark contamination and locate the matching passages."""
    return find_leaks(
        table(spark, source, "documents"), table(spark, source, "benchmark")
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(table(spark, source, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS bigint) AS n_chars"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Plan a data mix of 1.5 times the corpus size, with at most two epochs per source."""
    plan = plan_mix(table(spark, source, "documents"), **MIX_OPTIONS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Bin-pack documents into 1024-token sequences and return the location of each piece."""
    documents = table(spark, source, "documents")
    tokenizer = read_tokenizer(COUNTING_TOKENIZER)
    pieces = pack_pieces(documents, tokenizer, **PACKING_OPTIONS)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Map each word in the documents to a much more frequent spelling at edit distance 1."""
    return group_variants(extract_word_occurrences(table(spark, source, "documents")))


def conversation_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Count each conversation's errors and return the minimum-cost edits that make it well formed."""
    return build_repair_report(
        repair_conversations(table(spark, source, "conversations"))
    )
