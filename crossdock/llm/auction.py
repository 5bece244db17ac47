"""Find minimum-cost edits for a sequence of turns using the auction shortest-path algorithm.

The lattice has one node per row and state of the pattern ``(s?(ua)+)?``, and each arc edits one
row. Every node has a price that never exceeds an outgoing arc's cost plus the price of that arc's
target. An arc is *tight* when the two are equal. The algorithm extends the path along a tight arc
if there is one. Otherwise it raises the node's price until an arc is tight and contracts the path
(Bertsekas, "An Auction Algorithm for Shortest Paths", 1991). Once a path reaches the end, the
shortest paths are exactly those that consist of tight arcs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from math import inf
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

USER, ASSISTANT = "user", "assistant"

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# For each state, the roles of the turns to append if the conversation ends in that state.
CLOSING_ROLES = ((), (USER, ASSISTANT), (ASSISTANT,), ())
CLOSING_COSTS = tuple(EDIT_COSTS[INSERT] * len(roles) for roles in CLOSING_ROLES)

# Each row is encoded as one symbol: its role's initial or OTHER_ROLE, uppercased if the row is
# truncated. Rows that must be deleted are encoded as UNUSABLE.
OTHER_ROLE, UNUSABLE = "o", "-"
_SYMBOLS = "suaoSUAO-"

# Number of rows between auction origins, working backwards from the last row. Each auction stops
# at the paths settled by the previous one, which keeps price increases small and makes the running
# time linear rather than quadratic in the number of rows.
_STRIDE = 8


class Arc(NamedTuple):
    """The ``edits`` for one row, the role each edit assigns, and the resulting ``state``."""

    edits: str
    roles: tuple[str | None, ...]
    cost: int
    state: int


def _expected_transition(state: int) -> tuple[str, int]:
    return (ASSISTANT, AFTER_ASSISTANT) if state == AFTER_USER else (USER, AFTER_USER)


def _build_outgoing_arcs(symbol: str, state: int) -> list[Arc]:
    """Return a node's outgoing arcs, sorted by their edits.

    An insertion is part of the following row's arc. Two consecutive insertions are never optimal,
    and insert-then-delete sorts after the equivalent delete-then-insert, so neither needs an arc.
    """
    candidates = [(DELETE, (None,), state)]
    if symbol != UNUSABLE:
        inserted_role, inserted_state = _expected_transition(state)
        for edits, roles, prev_state in (
            ("", (), state),
            (INSERT, (inserted_role,), inserted_state),
        ):
            role, next_state = _expected_transition(prev_state)
            if symbol.lower() == role[0]:
                candidates.append((edits + KEEP, (*roles, None), next_state))
            else:
                candidates.append((edits + REROLE, (*roles, role), next_state))
        if symbol.lower() == "s" and state == START:
            candidates.append((KEEP, (None,), AFTER_SYSTEM))

    def compute_cost(edits: str) -> int:
        return sum(map(EDIT_COSTS.get, edits)) + TRUNCATED_COST * (
            symbol.isupper() and edits != DELETE
        )

    return sorted(
        Arc(edits, roles, compute_cost(edits), next_state)
        for edits, roles, next_state in candidates
    )


_ARCS = {node: _build_outgoing_arcs(*node) for node in product(_SYMBOLS, STATES)}


class EditLattice:
    """Graph of possible edits to the rows in ``symbols``, with ``exit_costs`` per final state.

    Nodes are numbered in row-major order. A node is *settled* once its price equals the true
    minimum cost from that node to the end.
    """

    def __init__(self, symbols: str, exit_costs: Sequence[float]) -> None:
        self._symbols = symbols
        self._end = len(STATES) * len(symbols)
        self.prices = [0] * self._end + list(exit_costs)
        self._settled = [False] * self._end + [True] * len(STATES)
        for stop in range(self._end, 0, -len(STATES) * _STRIDE):
            start = max(stop - len(STATES) * _STRIDE, 0)
            lower_bound = min(self._auction(stop + state) for state in STATES)
            self.prices[start:stop] = [lower_bound] * (stop - start)

    def arcs(self, node: int) -> list[tuple[Arc, int]]:
        """Return a node's outgoing arcs as ``(arc, target node)`` pairs."""
        row, state = divmod(node, len(STATES))
        next_row_offset = node - state + len(STATES)
        return [
            (arc, next_row_offset + arc.state)
            for arc in _ARCS[self._symbols[row], state]
        ]

    def _auction(self, origin: int) -> float:
        """Raise prices until a tight path joins ``origin`` to a settled node; return its price."""
        prices, path = self.prices, [origin]
        while not self._settled[node := path[-1]] and prices[origin] < inf:
            bid, best_target = min(
                (arc.cost + prices[target], target) for arc, target in self.arcs(node)
            )
            if prices[node] == bid:
                path.append(best_target)
            else:
                prices[node] = bid
                if node != origin:
                    path.pop()
        for node in path:
            self._settled[node] = True
        return prices[origin]

    def cost(self, state: int) -> float:
        """Return the minimum total cost, including the exit cost, from the initial ``state``."""
        return self._auction(state)

    def trace(self, state: int) -> list[Arc]:
        """Return the shortest path from ``state``, breaking ties by ASCII order of the edits.

        A tight arc may lead to a node with no tight outgoing arc, so the search backtracks.
        """
        self._auction(state)
        prices = self.prices
        path = [(None, state)]
        dead_ends = set()
        while (node := path[-1][1]) < self._end:
            for arc, target in self.arcs(node):
                if (
                    prices[node] == arc.cost + prices[target]
                    and target not in dead_ends
                ):
                    path.append((arc, target))
                    break
            else:
                dead_ends.add(path.pop()[1])
        return [arc for arc, _ in path[1:]]
