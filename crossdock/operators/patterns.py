"""Join each text to the regex rule with the longest match, avoiding a cross join."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.errors import InvalidInputError
from crossdock.functions.text import distinct_ngrams, stripped
from crossdock.operators.partitions import repartition_if_small
from crossdock.sources.literals import create_local_df

# Rule lists are maintained by hand. Longer lists are rejected because the rules are broadcast.
MAX_RULES = 100_000

# Maximum number of rows that character class expansion may add to that broadcast. A rule that
# would exceed the limit is evaluated against every text instead.
MAX_CLASS_ANCHORS = 500_000

# Texts and literals are ASCII-lowercased before comparison, so these flags don't affect prefiltering.
_SUPPORTED_INLINE_FLAGS = re.compile(r"\(\?[dims-]+([:)])")
_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)

# A character class, or an escape sequence that matches a single character or a boundary.
_ATOM = re.compile(
    r"(?s)\[(?!\^?\])(?:\\.|[^\[\]\\])+\]|\\[pPx]\{[^}]*\}|\\(?:u....|x..|[pP].|.)"
)
_BOUNDARY = re.compile(r"\\[bBAzZ]")
_SIMPLE_CHAR_CLASS = re.compile(r"\[(\w+)\]")

# A simplified pattern replaces each character class with a private-use code point from here up.
_PLACEHOLDER_BASE = 0x100000
_PLACEHOLDER = re.compile(f"[{chr(_PLACEHOLDER_BASE)}-\U0010ffff]")

# Quoting, numeric escapes and surrogates can change the meaning of literal characters. So can other
# flags, lookarounds, nested classes and dangling quantifiers, which are detected in the simplified
# pattern. No requirements are inferred for a pattern that contains any of them.
_UNSUPPORTED_ESCAPE = re.compile(r"\\[0-9ckENQGRX]|\\u[dD][89a-fA-F]")
_UNSUPPORTED_SYNTAX = re.compile(r"\(\?[^:]|\[|(?:^|[|(:])\{")

_OPTIONAL_QUANTIFIER = re.compile(r"(?:\+|\{[^}]*\})*(?:[?*]|\{0)")
_QUANTIFIED_ATOM = re.compile(r"(?s)(.)(?:[?*+]|\{[^}]*\})+")


class CharacterClass(NamedTuple):
    """A regex fragment that matches a single character."""

    expression: str


MatchRequirement = list[str] | CharacterClass


def extract_match_requirements(pattern: str) -> list[MatchRequirement]:
    """Return what a match must contain, for each alternative of a valid regex.

    A requirement is either a list of ASCII-lowercased literals or a character class. An empty
    list means that nothing could be inferred for that alternative.
    """
    char_classes: dict[str, CharacterClass] = {}

    def simplify_atom(atom: re.Match) -> str:
        if simple_class := _SIMPLE_CHAR_CLASS.fullmatch(atom[0]):
            return f"({'|'.join(simple_class[1])})"
        if _BOUNDARY.fullmatch(atom[0]):
            return "."
        char_classes[placeholder := chr(_PLACEHOLDER_BASE + len(char_classes))] = (
            CharacterClass(atom[0])
        )
        return placeholder

    simplified = _ATOM.sub(simplify_atom, pattern)
    simplified = _SUPPORTED_INLINE_FLAGS.sub(
        lambda flags: "(?:" if flags[1] == ":" else ".", simplified
    )
    is_unsupported = _UNSUPPORTED_ESCAPE.search(pattern) or _UNSUPPORTED_SYNTAX.search(
        simplified
    )
    if is_unsupported or _PLACEHOLDER.search(pattern):
        return [[]]
    return _parse_requirements(
        simplified.translate(_ASCII_LOWERCASE_TABLE), char_classes
    )


def _parse_requirements(
    simplified: str, char_classes: Mapping[str, CharacterClass]
) -> list[MatchRequirement]:
    def mask_quantified_atom(match: re.Match) -> str:
        is_required_class = match[1] in char_classes and not _OPTIONAL_QUANTIFIER.match(
            match[0], 1
        )
        return f".{match[1]}." if is_required_class else "."

    requirements = []
    for alternative, groups in _split_alternatives(simplified):
        masked = _QUANTIFIED_ATOM.sub(mask_quantified_atom, alternative)
        literals = [
            literal
            for literal in re.split("[.^$]", _PLACEHOLDER.sub(".", masked))
            if literal
        ]
        group_reqs = filter(
            all, (_parse_requirements(group, char_classes) for group in groups)
        )
        class_reqs = (
            [char_classes[placeholder]] for placeholder in _PLACEHOLDER.findall(masked)
        )
        requirements += (
            [literals] if literals else next(group_reqs, None) or next(class_reqs, [[]])
        )
    return requirements


def _split_alternatives(simplified: str) -> Iterator[tuple[str, list[str]]]:
    """Yield each top-level alternative, with its groups replaced by dots, and its required groups."""
    alternative = ""
    required_groups = []
    paren_stack = []
    for pos, char in enumerate(f"{simplified}|"):
        if char == "(":
            paren_stack.append(pos)
        elif char == ")":
            group_body = simplified[paren_stack.pop() + 1 : pos].removeprefix("?:")
            if not paren_stack:
                alternative += "."
                required_groups += (
                    []
                    if _OPTIONAL_QUANTIFIER.match(simplified, pos + 1)
                    else [group_body]
                )
        elif char == "|" and not paren_stack:
            yield alternative, required_groups
            alternative, required_groups = "", []
        elif not paren_stack:
            alternative += char


def _extract_ngrams(literals: list[str]) -> list[str]:
    """Return the bigrams of the literals, falling back to unigrams if there are none."""
    bigrams = {
        literal[i : i + 2] for literal in literals for i in range(len(literal) - 1)
    }
    return sorted(bigrams or literals)


def _expand_char_classes(
    rule_reqs: list[list[MatchRequirement]], texts_df: DataFrame, text_col: str
) -> list[list[list[str]]]:
    """Expand each character class into one requirement per matching character in the texts.

    Classes are evaluated by the same regex engine that runs the rules, so any class syntax works.
    """
    class_counts = Counter(
        req for reqs in rule_reqs for req in reqs if isinstance(req, CharacterClass)
    )
    if not class_counts:
        return rule_reqs
    # Safe to collect: at most one row per Unicode character.
    distinct_chars = (
        texts_df.select(F.explode(distinct_ngrams(text_col, 1))).distinct().toArrow()
    )
    alphabet = F.lit("".join(distinct_chars[0].to_pylist()))
    any_case_pattern = F.format_string("%s|(?i)%s", "class", "class")
    classes_df = create_local_df(texts_df.sparkSession, class_counts, "class string")
    matches_df = classes_df.select(
        "class", F.regexp_extract_all(alphabet, any_case_pattern, 0)
    )
    expansions, row_budget = {}, MAX_CLASS_ANCHORS
    for expression, chars in matches_df.toLocalIterator():
        char_class = CharacterClass(expression)
        if (row_count := len(chars) * class_counts[char_class]) <= row_budget:
            expansions[char_class], row_budget = [
                [c] for c in set("".join(chars).translate(_ASCII_LOWERCASE_TABLE))
            ], row_budget - row_count

    def expand_requirement(req: MatchRequirement) -> list[list[str]]:
        return expansions.get(req, [[]]) if isinstance(req, CharacterClass) else [req]

    return [
        [literals for req in reqs for literals in expand_requirement(req)]
        for reqs in rule_reqs
    ]


def _build_rule_anchors(
    rules_df: DataFrame, pattern_col: str, texts_df: DataFrame, text_col: str
) -> DataFrame:
    """Return one row per valid rule and requirement, with its rarest n-gram and longest literal."""
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col(pattern_col)
    )
    valid_df = rules_df.filter((stripped(pattern_col) != "") & compiled.isNotNull())
    rules_table = valid_df.limit(MAX_RULES + 1).toArrow()
    if rules_table.num_rows > MAX_RULES:
        raise InvalidInputError(f"more than {MAX_RULES} rules")

    rule_reqs = [
        extract_match_requirements(pattern)
        for pattern in rules_table[pattern_col].to_pylist()
    ]
    rule_reqs = _expand_char_classes(rule_reqs, texts_df, text_col)
    rules_table = rules_table.take(
        pa.array([i for i, reqs in enumerate(rule_reqs) for _ in reqs], pa.int64())
    )
    required_literals = [literals for reqs in rule_reqs for literals in reqs]
    ngram_counts = Counter(
        ngram for literals in required_literals for ngram in _extract_ngrams(literals)
    )
    anchors = [
        min(_extract_ngrams(literals), key=ngram_counts.get, default="")
        for literals in required_literals
    ]
    longest_literals = [
        max(literals, key=len, default="") for literals in required_literals
    ]
    return rules_df.sparkSession.createDataFrame(
        rules_table.append_column("anchor", [anchors]).append_column(
            "required", [longest_literals]
        ),
        valid_df.withColumns({"anchor": F.lit(""), "required": F.lit("")}).schema,
    )


def find_candidate_pairs(
    texts_df: DataFrame, text_col: str, rules_df: DataFrame, pattern_col: str
) -> DataFrame:
    """Pair each distinct ``text_col`` value with the rules that may match it. Pairs may repeat.

    This is an equi-join on an anchor: a case-folded unigram or bigram that the rule requires. A
    rule gets one anchor per alternative, or one per class member if it only requires a character
    class. A rule with no requirements, such as ``.+``, gets the empty anchor, which joins to
    every text.
    """
    return (
        repartition_if_small(texts_df.select(text_col).distinct())
        .withColumn("folded", F.translate(text_col, ascii_uppercase, ascii_lowercase))
        .withColumn("anchor", F.explode_outer(distinct_ngrams("folded", 0, 1, 2)))
        .join(
            F.broadcast(_build_rule_anchors(rules_df, pattern_col, texts_df, text_col)),
            "anchor",
        )
        .filter(F.contains("folded", "required"))
        .select(text_col, *rules_df.columns)
    )


def find_longest_match(
    texts_df: DataFrame,
    text_col: str,
    rules_df: DataFrame,
    pattern_col: str,
    rank_col: str,
) -> DataFrame:
    """Return one row per distinct matched text, with the best rule's columns and ``matched_text``.

    Only each pattern's leftmost match is considered, and only if it is non-empty. The longest match
    is selected, with ties broken by lowest ``rank_col``. Null, blank and invalid patterns are skipped.
    """
    candidates_df = find_candidate_pairs(texts_df, text_col, rules_df, pattern_col)
    matched_text = F.call_function(
        "regexp_extract", F.col(text_col), F.col(pattern_col), F.lit(0)
    )
    best_match = F.min_by(
        F.struct(*rules_df.columns, "matched_text"),
        F.struct(-F.length("matched_text"), rank_col),
    )
    return (
        candidates_df.withColumn("matched_text", matched_text)
        .groupBy(text_col)
        .agg(best_match.alias("best"))
        .select(text_col, "best.*")
        .filter(F.col("matched_text") != "")
    )
