"""Streaming search for the minimum-cost edits that give a conversation a valid role order.

This is an online Viterbi search over the four states of ``(s?(ua)+)?``. The best path into each state, its *survivor*,
is a leaf in a tree of backpointers. Nodes are reference-counted and removed when their count reaches zero. Once the
root has a single reference, all survivors share its child, so that child's edits are final and can be emitted.

Ties are broken by the lexicographically smallest edit string. All survivors have consumed the same turns, so none is a
prefix of another and later edits cannot change their order. Keeping them sorted lets their pending edit strings be
compared by rank in constant time, regardless of length.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DELETE, INSERT, KEEP, REROLE = "DIKR"

# The role assigned to an inserted or relabeled turn in each state.
EXPECTED_ROLE = ("user", "user", "assistant", "user")

# Sentinel role codes for a turn that must be deleted, and for one whose role is not valid in any state.
UNUSABLE, FOREIGN = "-", "?"

# The turn features used by the search: its role code (the role's initial or a sentinel) and whether it is truncated.
TurnKind = tuple[str, bool]
TURN_KINDS = ((UNUSABLE, False), *product(("s", "u", "a", FOREIGN), (False, True)))


class RepairCosts(NamedTuple):
    rerole: int = 2
    delete: int = 3
    insert: int = 2
    # Additional penalty for retaining a truncated turn.
    truncated: int = 1


def state_after_expected_role(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _iter_transitions(
    state: int, role_code: str, is_truncated: bool, costs: RepairCosts
) -> Iterator[tuple[str, int, int]]:
    """Yield the edits, cost and next state for each way to consume one turn after up to two insertions."""
    for num_inserts in range(3):
        prefix = INSERT * num_inserts
        base_cost = costs.insert * num_inserts
        yield prefix + DELETE, base_cost + costs.delete, state
        if role_code != UNUSABLE:
            base_cost += costs.truncated * is_truncated
            yield prefix + REROLE, base_cost + costs.rerole, state_after_expected_role(
                state
            )
            if role_code == EXPECTED_ROLE[state][0]:
                yield prefix + KEEP, base_cost, state_after_expected_role(state)
            elif role_code == "s" and state == START:
                yield prefix + KEEP, base_cost, AFTER_SYSTEM
        state = state_after_expected_role(state)


# One (state, cost relative to the cheapest path) pair per survivor, sorted by edit string.
StateCosts = tuple[tuple[int, int], ...]
INITIAL_STATE_COSTS: StateCosts = ((START, 0),)


class Trellis(dict):
    """Transition table from state costs and turn kind to the next state costs and each survivor's parent and edits.

    Costs are relative and stay within a narrow range, so there are few distinct keys and each transition is memoized.
    """

    def __init__(self, costs: RepairCosts):
        super().__init__()
        self.costs = costs

    def __missing__(
        self, key: tuple[StateCosts, str, bool]
    ) -> tuple[StateCosts, list[tuple[int, str]]]:
        (state_costs, *turn_kind), costs, best = key, self.costs, {}
        for rank, (state, path_cost) in enumerate(state_costs):
            for edits, cost, next_state in _iter_transitions(state, *turn_kind, costs):
                path = path_cost + cost, rank, edits
                best[next_state] = min(best.get(next_state, path), path)

        # A path that has not started alternating roles can save at most one edit over those that have, by keeping a
        # system turn. Prune it beyond that bound: it can no longer tie and would only stop the survivors from merging.
        bound = min(
            best[AFTER_USER][0] + max(costs.insert, costs.rerole),
            best[AFTER_ASSISTANT][0] + costs.delete,
        )
        survivors = sorted(
            (rank, edits, state, cost)
            for state, (cost, rank, edits) in best.items()
            if state >= AFTER_USER or cost <= bound
        )
        min_cost = min(cost for *_, cost in survivors)
        self[key] = tuple((state, cost - min_cost) for *_, state, cost in survivors), [
            path[:2] for path in survivors
        ]
        return self[key]

    def ending(self, state_costs: StateCosts) -> tuple[int, str]:
        """Return the rank of the survivor with the lowest final cost, and any insertions needed to complete it."""
        final_inserts = {
            START: "",
            AFTER_SYSTEM: INSERT * 2,
            AFTER_USER: INSERT,
            AFTER_ASSISTANT: "",
        }
        return min(
            (
                path_cost + self.costs.insert * len(final_inserts[state]),
                rank,
                final_inserts[state],
            )
            for rank, (state, path_cost) in enumerate(state_costs)
        )[1:]


class _Node:
    """The edits for one turn on a path. Its reference count is its number of children, plus one while it is a leaf."""

    __slots__ = ("parent", "letters", "turn", "references", "children")

    def __init__(self, parent: "_Node | None", edits: str = "", turn: object = None):
        self.parent = parent
        self.letters = edits
        self.turn = turn
        self.references = 1
        self.children = []
        if parent:
            parent.references += 1
            parent.children.append(self)

    def release(self) -> None:
        node = self
        node.references -= 1
        while not node.references:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1


class ViterbiSearch:
    """Online Viterbi search over one conversation, buffering only the turns since the survivors' last common ancestor.

    It can resume mid-conversation from ``state_costs``. The first finalized item may then have no edits and no turn.
    """

    def __init__(self, trellis: Trellis, state_costs: StateCosts = INITIAL_STATE_COSTS):
        self._trellis = trellis
        self._standing = state_costs
        self._root = _Node(None)
        self._leaves = [self._root]
        if len(state_costs) > 1:
            self._grow([(0, "")] * len(state_costs), None)

    def advance(
        self, turn: object, role_code: str, is_truncated: bool
    ) -> list[tuple[str, object]]:
        """Consume the next turn and return the ``(edits, turn)`` pairs that become final as a result."""
        self._standing, transitions = self._trellis[
            self._standing, role_code, is_truncated
        ]
        return self._grow(transitions, turn)

    def finish(self, ending: tuple[int, str] | None = None) -> list[tuple[str, object]]:
        """Flush pending turns using ``ending`` or the cheapest one. The last item has the final inserts and no turn."""
        return self._grow([ending or self._trellis.ending(self._standing)], None)

    def _grow(
        self, transitions: list[tuple[int, str]], turn: object
    ) -> list[tuple[str, object]]:
        old_leaves, self._leaves = self._leaves, [
            _Node(self._leaves[rank], edits, turn) for rank, edits in transitions
        ]
        for leaf in old_leaves:
            leaf.release()
        finalized = []
        while self._root.references == 1 and self._root.children:
            self._root = self._root.children.pop()
            self._root.parent = None
            finalized.append((self._root.letters, self._root.turn))
        return finalized
