"""CLI entry point for the corpus queries: ``python -m crossdock.llm QUERY --source FOLDER``."""

import sys

from crossdock.cli import main
from crossdock.llm import queries

_ALL_QUERIES = (
    queries.token_counts,
    queries.embedding_neighbours,
    queries.repeated_word_removal,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.packed_sequences,
    queries.repeated_byte_removal,
    queries.benchmark_leaks,
    queries.page_texts,
    queries.source_mix,
    queries.packed_pieces,
    queries.spelling_variants,
    queries.conversation_repairs,
)
JOBS = {query.__name__: query for query in _ALL_QUERIES}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
