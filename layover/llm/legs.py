"""Split the trellis search over a very long conversation into parallel segments without changing the resulting repair.

Survivor paths carry only their state costs from one turn to the next, and there are few distinct cost vectors. A
segment can therefore be summarised independently of earlier turns: its *transition table* maps each initial cost vector
to the final one and to each final survivor's ancestor. A forward pass over these tables gives the actual state costs at
every segment boundary, and a traceback from the lowest-cost ending gives the survivor that the repair uses there.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from layover.llm.survivors import (
    TURN_KINDS,
    INITIAL_STATE_COSTS,
    START,
    TurnKind,
    StateCosts,
    Trellis,
)

# Indexed by initial cost vector ID. Each entry is the final cost vector ID followed by each survivor's ancestor.
SegmentTransitions = Sequence[Sequence[int]]


class SegmentPlan(NamedTuple):
    """A segment's boundary conditions: the repair's initial costs and state, and its final survivor and edit codes."""

    standing: StateCosts = INITIAL_STATE_COSTS
    state: int = START
    ending: tuple[int, str] | None = None


class TrellisStateSpace:
    """The reachable cost vectors of a trellis, indexed in breadth-first order from the initial state costs."""

    def __init__(self, trellis: Trellis):
        self.trellis = trellis
        self.standings = [INITIAL_STATE_COSTS]
        self._numbers = {INITIAL_STATE_COSTS: 0}
        for costs in self.standings:
            for kind in TURN_KINDS:
                next_costs, _ = trellis[costs, *kind]
                if self._numbers.setdefault(next_costs, len(self.standings)) == len(
                    self.standings
                ):
                    self.standings.append(next_costs)

    def _extended(
        self, transitions: SegmentTransitions, kind: TurnKind
    ) -> Iterator[tuple[int, ...]]:
        for costs_id, *ancestors in transitions:
            next_costs, backpointers = self.trellis[self.standings[costs_id], *kind]
            yield self._numbers[next_costs], *[
                ancestors[parent] for parent, _ in backpointers
            ]

    def crossing(self, kinds: Iterable[TurnKind]) -> SegmentTransitions:
        """Compute a segment's transition table. Recurring tables are memoised, so most turns need only a lookup."""
        tables = [
            tuple(
                (costs_id, *range(len(costs)))
                for costs_id, costs in enumerate(self.standings)
            )
        ]
        table_ids = {tables[0]: 0}
        cache = {}
        current_id = 0
        for kind in kinds:
            if (current_id, kind) not in cache:
                next_table = tuple(self._extended(tables[current_id], kind))
                cache[current_id, kind] = table_ids.setdefault(next_table, len(tables))
                if len(table_ids) > len(tables):
                    tables.append(next_table)
            current_id = cache[current_id, kind]
        return tables[current_id]

    def legs(
        self, segment_transitions: Iterable[SegmentTransitions]
    ) -> list[SegmentPlan]:
        """Build a plan for each segment of a conversation, given the segments' transition tables in order."""
        costs_id, history, plans = 0, [], []
        for transitions in segment_transitions:
            entry_costs, (costs_id, *ancestors) = (
                self.standings[costs_id],
                transitions[costs_id],
            )
            history.append((entry_costs, ancestors))
        ending = self.trellis.ending(self.standings[costs_id])
        for entry_costs, ancestors in reversed(history):
            rank = ancestors[ending[0]]
            plans.append(SegmentPlan(entry_costs, entry_costs[rank][0], ending))
            ending = rank, ""
        return plans[::-1]
