"""Company branch definitions, and expressions that derive the branch from file and table names."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Branch(NamedTuple):
    code: str
    tag: str
    letter: str
    site: str


# The five branches, head office first. If a name matches several, the first takes precedence.
BRANCHES = (
    Branch("21", "cho", "H", "長野"),
    Branch("34", "fun", "F", "船橋"),
    Branch("35", "ich", "K", "市川"),
    Branch("23", "nak", "N", "中野"),
    Branch("22", "suz", "Z", "須坂"),
)
HEAD_OFFICE = BRANCHES[0]
BRANCH_CODES = [branch.code for branch in BRANCHES]

# Fallback code and site for a name without a tag, and fallback site for an unknown letter.
UNKNOWN_CODE = "99"
UNKNOWN_SITE = "未知"
OTHER_SITE = "その他"


def build_branch_case(
    predicate: Callable[[Branch], Column], value_fn: Callable[[Branch], Column | str]
) -> Column:
    """Build a ``when`` chain for the first matching branch. Callers may append ``otherwise``."""
    case_expr = F.when(predicate(HEAD_OFFICE), value_fn(HEAD_OFFICE))
    for branch in BRANCHES[1:]:
        case_expr = case_expr.when(predicate(branch), value_fn(branch))
    return case_expr


def tag_branch(name: Column | str) -> Column:
    """Return the code of the branch whose tag appears in a work file name (case-insensitive)."""
    lower_name = F.lower(name)
    return build_branch_case(
        lambda b: lower_name.contains(b.tag), lambda b: b.code
    ).otherwise(UNKNOWN_CODE)


def letter_branch(name: Column) -> Column:
    """Return the code of the branch whose letter precedes '.csv' in a master file name, or null.

    Head office master files have no branch letter.
    """
    code_from_letter = build_branch_case(
        lambda b: name.contains(f"{b.letter}.csv"), lambda b: b.code
    )
    return F.when(name.rlike(r"\AM\d+\.csv\z"), HEAD_OFFICE.code).otherwise(
        code_from_letter
    )


def _matches_letter(letter: Column) -> Callable[[Branch], Column]:
    return lambda branch: letter.isin(branch.letter, branch.letter.lower())


def letter_to_branch_code(letter: Column) -> Column:
    return build_branch_case(_matches_letter(letter), lambda b: b.code).otherwise(
        UNKNOWN_CODE
    )


def letter_to_site(letter: Column) -> Column:
    return build_branch_case(_matches_letter(letter), lambda b: b.site).otherwise(
        OTHER_SITE
    )


def branch_code_to_site(code: Column) -> Column:
    return build_branch_case(lambda b: code == b.code, lambda b: b.site).otherwise(
        UNKNOWN_SITE
    )


def tag_to_branch_code(tag: Column) -> Column:
    return build_branch_case(lambda b: tag == b.tag, lambda b: b.code)
