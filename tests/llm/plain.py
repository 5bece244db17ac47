"""Naive reference implementations used to verify the operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby, pairwise

import numpy as np
from xxhash import xxh64_intdigest


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def flag_repeated_symbols(texts: Sequence[Sequence], window: int) -> list[list[bool]]:
    """Flag each symbol covered by a window that occurs more than once across all texts."""
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    all_flags = []
    for text in texts:
        flags = [False] * len(text)
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                flags[i : i + window] = [True] * window
        all_flags.append(flags)
    return all_flags


def flags_to_spans(flags: list[bool]) -> list[tuple[int, int]]:
    spans, start = [], 0
    for flag, run in groupby(flags):
        end = start + len(list(run))
        spans += [(start, end)] * flag
        start = end
    return spans


def drop_flagged(symbols: Sequence, flags: list[bool]) -> list:
    return [symbol for symbol, flag in zip(symbols, flags) if not flag]


def compute_simhash(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles if shingle]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each key to the smallest key in its component, linking fingerprints by Hamming distance."""
    labels: dict[int, int] = {}
    for root in sorted(fingerprints):
        stack = [] if root in labels else [root]
        labels.setdefault(root, root)
        while stack:
            current = fingerprints[stack.pop()]
            for key, other in fingerprints.items():
                if (
                    key not in labels
                    and ((current ^ other) % 2**64).bit_count() <= max_distance
                ):
                    labels[key] = root
                    stack.append(key)
    return labels


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from a passage to any substring, using the full DP matrix."""
    code_points = np.array([ord(character) for character in text])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in passage:
        next_row = row + 1
        next_row[1:] = np.minimum(
            next_row[1:], row[:-1] + (code_points != ord(character))
        )
        row = np.minimum.accumulate(next_row - offsets) + offsets
    return int(row.min())


def compute_mix_targets(
    sizes: dict, weights: dict, total_share: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, cap sources at ``max_epochs`` and redistribute the excess."""
    capped: dict = {}
    while True:
        remaining = Fraction(total_share) * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        shares = {
            s: remaining * weight / (sum(uncapped_weights.values()) or 1)
            for s, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in shares
            if shares[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return {
                source: float(target) for source, target in (capped | shares).items()
            }
        capped |= newly_capped


def find_spelling_variants(
    words: Iterable[str], min_length: int = 6, min_count: int = 5
) -> list[tuple]:
    """Find spelling variants by enumerating all single-character edits.

    Return tuples of word, preferred form, root, count, neighbor count and preferred form count.
    """
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    letters = ["", *set("".join(counts))]
    neighbors, preferred = {}, {}
    for word, n in counts.items():
        splits = (
            (word[:i], word[i + skip :])
            for i in range(len(word) + 1)
            for skip in (0, 1)
        )
        candidates = (
            prefix + letter + suffix for prefix, suffix in splits for letter in letters
        )
        neighbors[word] = {other for other in candidates if other in counts} - {word}
        best = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        preferred[word] = best if counts.get(best, 0) >= 5 * n else None

    def find_root(word: str) -> str:
        return word if preferred[word] is None else find_root(preferred[word])

    return [
        (w, preferred[w], find_root(w), n, len(neighbors[w]), counts.get(preferred[w]))
        for w, n in counts.items()
    ]


def compute_conversation_repair(rows: Iterable[tuple]) -> tuple:
    """Repair ``(turn, role, text)`` rows using uniform-cost search.

    Return the defect counts, repair cost, edit script and digest of the repaired conversation.
    """
    normalized = [
        (turn, *(" " if x is None else x for x in rest)) for turn, *rest in rows
    ]
    normalized.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = {row[0] for row in normalized} - {None}
    messages = [row[1:] for row in normalized]

    def classify_defect(index: int) -> str | None:
        if not (words := split_words(messages[index][1])):
            return "blank"
        if messages[index] in messages[:index]:
            return "duplicate"
        return None if words[-1][-1] in ".!?" else "truncated"

    defects = [classify_defect(index) for index in range(len(messages))]
    counts = (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(messages)
        ),
    )
    queue, seen = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, position, repaired = heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            text = "\n".join(map(":".join, repaired))
            return *counts, cost, edit_script, sha256(text.encode()).hexdigest()
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (position, role_initials[-1:]) in seen
        ):
            continue
        seen.add((position, role_initials[-1:]))
        edits = [(5, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(messages):
            edits.append((2, "D", 1, []))
            if defects[position] in (None, "truncated"):
                penalty = 5 if defects[position] else 0
                edits.append((penalty, "K", 1, [messages[position]]))
                edits += [
                    (1 + penalty, "R", 1, [(r, messages[position][1])])
                    for r in ("user", "assistant")
                ]
        for edit_cost, opcode, consumed, added in edits:
            heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + opcode,
                    position + consumed,
                    (*repaired, *added),
                ),
            )
