"""Match each GPS fix to at most one leg, minimising each trace's cost while keeping its legs non-decreasing.

This is Viterbi decoding of a left-to-right hidden Markov model whose states are the legs of a path. Only the few
candidate legs near each fix are considered, and each step is vectorised across all traces in a batch.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

TRACE_KEY = ("vehicle_id", "trace_start")
FIX_COLUMNS = ("vehicle_id", "fix_time", "trip_id", "trace_start")
MATCH_COLUMNS = ("leg", "offset_m", "progress_m")

ROWS_AT_ONCE = 200_000

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_max_weight_chains(
    trace: np.ndarray, fix: np.ndarray, leg: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return the candidate indices, at most one per fix, that maximise each trace's weight with non-decreasing legs.

    Candidates must be sorted by trace and fix, and weights must be positive integers. Ties go to the earlier leg.
    """
    if not len(trace):
        return np.zeros(0, np.int64)
    _, trace_starts, trace = np.unique(trace, return_index=True, return_inverse=True)
    fix = np.unique(fix, return_inverse=True)[1]
    step = fix - fix[trace_starts][trace]
    trace_lengths = np.maximum.reduceat(step, trace_starts) + 1
    # Rank traces longest first, so the active states always form a prefix of the state array.
    trace_rank = np.argsort(np.argsort(-trace_lengths, kind="stable"))
    stride = int(leg.max()) + 1
    states, state_indices = np.unique(
        trace_rank[trace] * stride + leg, return_inverse=True
    )
    state_ends = np.searchsorted(
        states // stride, np.arange(len(trace_lengths)), "right"
    )
    active_counts = state_ends[
        len(trace_lengths) - 1 - np.cumsum(np.bincount(trace_lengths))[:-1]
    ]

    # Each state tracks the best chain ending at or before its leg. A trace's scores are offset above those of all
    # preceding traces, so a single cumulative maximum works for the whole batch.
    scores = states // stride * (int(np.add.reduceat(weight, trace_starts).max()) + 1)
    chain_tails = np.full(len(states), -1)
    backpointers = np.empty(len(trace), np.int64)
    step_order = np.argsort(step, kind="stable")
    for num_active, (start, end) in zip(
        active_counts, pairwise([0, *np.cumsum(np.bincount(step))])
    ):
        candidates = step_order[start:end]
        candidate_states = state_indices[candidates]
        backpointers[candidates], chain_tails[candidate_states] = (
            chain_tails[candidate_states],
            candidates,
        )
        scores[candidate_states] += weight[candidates]
        scores[:num_active] = np.maximum.accumulate(scores[:num_active])
        is_new_max = np.diff(scores[:num_active], prepend=-1) > 0
        chain_tails[:num_active] = chain_tails[
            np.maximum.accumulate(np.arange(num_active) * is_new_max)
        ]

    selected = [chain_tails[state_ends - 1]]
    while len(selected[-1]):
        predecessors = backpointers[selected[-1]]
        selected.append(predecessors[predecessors >= 0])
    return np.concatenate(selected)


def _is_group_start(
    rows: pa.Table | pa.RecordBatch, keys: tuple[str, ...]
) -> np.ndarray:
    """Return a boolean mask marking the first row of each consecutive group with equal keys."""
    is_start = np.ones(len(rows), bool)
    is_start[1:] = np.any(
        [np.asarray(pc.not_equal(rows[key][1:], rows[key][:-1])) for key in keys],
        axis=0,
    )
    return is_start


def _iter_complete_traces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        split_index = (
            np.flatnonzero(_is_group_start(batch, TRACE_KEY))[-1]
            if sum(map(len, buffer)) >= ROWS_AT_ONCE
            else 0
        )
        if split_index:
            yield pa.Table.from_batches([*buffer, batch.slice(0, split_index)])
            buffer = []
        buffer.append(batch.slice(split_index))
    if buffer:
        yield pa.Table.from_batches(buffer)


def choose_legs(
    batches: Iterator[pa.RecordBatch], unmatched_cost_m: float
) -> Iterator[pa.RecordBatch]:
    """Reduce candidates, sorted by trace and time, to one row per fix. Candidates with a null leg never match."""
    for rows in _iter_complete_traces(batches):
        is_new_fix = _is_group_start(rows, ("vehicle_id", "fix_time"))
        trace = np.cumsum(_is_group_start(rows, TRACE_KEY))
        fix = np.cumsum(is_new_fix) - 1
        candidates = np.flatnonzero(np.asarray(rows["leg"].is_valid()))
        leg, offset = (
            rows[name].take(candidates).to_numpy() for name in MATCH_COLUMNS[:2]
        )
        weight_mm = np.ceil(1000 * (unmatched_cost_m - offset)).astype(np.int64)
        selected = candidates[
            find_max_weight_chains(trace[candidates], fix[candidates], leg, weight_mm)
        ]

        match_indices = np.full(fix[-1] + 1, -1)
        match_indices[fix[selected]] = selected
        matches = rows.select(MATCH_COLUMNS).take(
            pa.array(match_indices, mask=match_indices < 0)
        )
        max_progress = (
            pd.Series(matches["progress_m"].to_numpy())
            .groupby(trace[is_new_fix])
            .cummax()
        )
        columns = [
            *rows.select(FIX_COLUMNS).filter(is_new_fix).columns,
            *matches.columns[:2],
            pa.array(max_progress, pa.float64()),
        ]
        yield from pa.table(columns, [*FIX_COLUMNS, *MATCH_COLUMNS]).to_batches()
