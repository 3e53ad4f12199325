"""Repair conversations to an optional system turn, then alternating user and assistant turns, assistant last.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. It is shuffled once. Spark sorts the turns
to detect duplicates and order them, then the Viterbi search in ``survivors`` streams over them, so no conversation is
collected. Memory use scales with the longest sequence of turns whose edits are still undecided, which is only a few
turns unless many consecutive turns share a role.

Conversations longer than ``leg_turns`` are split across tasks. Their turns are numbered by range partition, duplicates
are found by aggregation, and segments are searched in parallel (see ``legs``). This also bounds the undecided sequence.
"""

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from layover.llm import survivors
from layover.llm.batches import slices
from layover.llm.legs import TrellisStateSpace, SegmentPlan
from layover.llm.survivors import (
    DELETE,
    EXPECTED_ROLE,
    INSERT,
    KEEP,
    REROLE,
    RepairCosts,
    Trellis,
)
from layover.llm.tables import (
    broadcast_if_small,
    join_lookup_table,
    with_row_id,
    with_running_totals,
)
from layover.operators.frames import Workspace, materialized, union_all

FAULTS = ("blank", "duplicate", "truncated")

# Allowed pairs of consecutive roles, identified by their initials.
VALID_ROLE_TRANSITIONS = frozenset({"su", "ua", "au"})

# Longer conversations are searched in segments of this many turns.
TURNS_PER_SEGMENT = 50_000

_EDITS_SCHEMA = "step long, edit string, cost long, turn long, fault string, given_role string, role string, text string"
_SUMMARY_METRICS = ("gaps", *FAULTS, "illegal", "cost")
_ROWS_PER_BATCH = 1024


def _map_sorted_groups(
    rows: DataFrame,
    map_group: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group through ``map_group``. Groups must be contiguous and sorted, key column first and text last."""
    output_schema = StructType([rows.schema[0], *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)
    text_index = len(rows.columns) - 1

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in slices(batches, text_index)
            for row in zip(*[column.to_pylist() for column in batch.columns])
        )
        output_rows = (
            (key, *row)
            for key, group in groupby(input_rows, itemgetter(0))
            for row in map_group(group)
        )
        for chunk in batched(output_rows, _ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return rows.mapInArrow(map_partition, output_schema)


def _repartition_and_sort(rows: DataFrame, key: str, *sort_columns: str) -> DataFrame:
    return rows.repartition(key).sortWithinPartitions(key, *sort_columns)


def _classify_fault(is_duplicate: Column) -> Column:
    last_char = F.right(F.btrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )
    return fault.alias("fault")


def _classify_turn(fault: str | None, role: str) -> survivors.TurnKind:
    role_initial = role[0] if role.startswith(("s", "u", "a")) else survivors.FOREIGN
    return (
        role_initial if fault is None or fault == "truncated" else survivors.UNUSABLE
    ), fault == "truncated"


def _stream_decoded_edits(
    rows: Iterator[tuple], trellis: Trellis, plan: SegmentPlan
) -> Iterator[tuple[str, tuple | None]]:
    search = survivors.ViterbiSearch(trellis, plan.standing)
    for *_, turn, fault, role, text in rows:
        yield from search.advance(
            (turn, fault, role, text), *_classify_turn(fault, role)
        )
    yield from search.finish(plan.ending)


def _generate_edit_rows(
    rows: Iterator[tuple], trellis: Trellis, plan: SegmentPlan = SegmentPlan()
) -> Iterator[tuple]:
    """Yield edit rows for a conversation or a single segment. Input rows must end with (turn, fault, role, text)."""
    costs, state = trellis.costs, plan.state
    steps = (
        (edit_code, row)
        for edit_codes, row in _stream_decoded_edits(rows, trellis, plan)
        for edit_code in edit_codes
    )
    for step, (edit_code, row) in enumerate(steps):
        turn, fault, given_role, text = (
            (None, None, None, "") if edit_code == INSERT else row
        )
        if edit_code == DELETE:
            yield step, edit_code, costs.delete, turn, fault, given_role, None, text
            continue
        role = given_role if edit_code == KEEP else EXPECTED_ROLE[state]
        cost = (
            costs.insert
            if edit_code == INSERT
            else costs.rerole * (edit_code == REROLE)
        )
        yield step, edit_code, cost + costs.truncated * (
            fault == "truncated"
        ), turn, fault, given_role, role, text
        state = (
            survivors.AFTER_SYSTEM
            if role[0] == "s"
            else survivors.state_after_expected_role(state)
        )


def _compute_unsegmented_edits(rows: DataFrame, trellis: Trellis) -> DataFrame:
    """Compute each conversation's edits in a single task, so its output rows are contiguous and ordered."""
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        )
        > 1
    )
    flagged_df = rows.repartition("conv_id").select(
        "conv_id", "turn", _classify_fault(is_duplicate), "role", "text"
    )
    sorted_df = flagged_df.sortWithinPartitions("conv_id", "turn", "role", "text")
    return _map_sorted_groups(
        sorted_df, lambda group: _generate_edit_rows(group, trellis), _EDITS_SCHEMA
    )


def _assign_segments(
    workspace: Workspace, rows: DataFrame, leg_turns: int
) -> DataFrame:
    """Label each turn with its ``fault``, position in the conversation (``place``) and segment key (``stretch``)."""
    sort_columns = [F.col(name) for name in ("turn", "role", "text", "_row")]
    numbered_df = with_running_totals(
        workspace,
        with_row_id(workspace, rows),
        sort_columns,
        ["conv_id"],
        place=F.lit(1),
    )
    numbered_df = workspace.keep(
        numbered_df.withColumn(
            "saying", F.struct("conv_id", "role", F.sha2("text", 256).alias("digest"))
        )
    )
    occurrences_df = numbered_df.groupBy("saying").agg(
        F.min("place").alias("first"), F.count("*").alias("uses")
    )
    joined_df = join_lookup_table(
        numbered_df,
        workspace.keep(occurrences_df.filter("uses > 1")),
        "saying",
        F.col("place"),
    )
    segment_key = F.struct(
        "conv_id", F.expr(f"(place - 1) div {leg_turns:d}").alias("number")
    ).alias("stretch")
    return workspace.keep(
        joined_df.select(
            segment_key,
            "place",
            "turn",
            _classify_fault(F.col("place") > F.col("first")),
            "role",
            "text",
        )
    )


def _plan_segments(
    segmented_df: DataFrame, state_space: TrellisStateSpace
) -> DataFrame:
    """Compute each segment's plan as JSON (``leg``). Only one summary row per segment is shuffled by conversation."""

    def summarize_segment(rows: Iterator[tuple]) -> Iterator[tuple]:
        yield (
            json.dumps(
                state_space.crossing(
                    _classify_turn(fault, role_initial)
                    for *_, fault, role_initial in rows
                )
            ),
        )

    def plan_conversation(rows: Iterator[tuple]) -> Iterator[tuple]:
        return enumerate(
            map(
                json.dumps,
                state_space.legs(json.loads(summary) for *_, summary in rows),
            )
        )

    turn_kinds_df = segmented_df.select(
        "stretch", "place", "fault", F.left("role", F.lit(1)).alias("initial")
    )
    summaries_df = _map_sorted_groups(
        _repartition_and_sort(turn_kinds_df, "stretch", "place"),
        summarize_segment,
        "crossing string",
    ).select("stretch.*", "crossing")
    plans_df = _map_sorted_groups(
        _repartition_and_sort(summaries_df, "conv_id", "number"),
        plan_conversation,
        "number long, leg string",
    )
    return plans_df.select(F.struct("conv_id", "number").alias("stretch"), "leg")


def _compute_segmented_edits(
    rows: DataFrame, trellis: Trellis, leg_turns: int
) -> DataFrame:
    """Compute edits for long conversations by segment. The result is materialized and unordered."""

    def decode_segment(group: Iterator[tuple]) -> Iterator[tuple]:
        first_row = next(group)
        initial_survivors, start_state, end_states = json.loads(first_row[2])
        return _generate_edit_rows(
            chain([first_row], group),
            trellis,
            SegmentPlan(
                tuple(map(tuple, initial_survivors)), start_state, tuple(end_states)
            ),
        )

    with Workspace(rows.sparkSession) as workspace:
        segmented_df = _assign_segments(workspace, rows, leg_turns)
        planned_df = segmented_df.join(
            workspace.keep(_plan_segments(segmented_df, TrellisStateSpace(trellis))),
            "stretch",
        )
        planned_df = planned_df.select(
            "stretch", "place", "leg", "turn", "fault", "role", "text"
        )
        edits_df = workspace.keep(
            _map_sorted_groups(
                _repartition_and_sort(planned_df, "stretch", "place"),
                decode_segment,
                _EDITS_SCHEMA,
            )
        )
        cumulative_count = F.sum("count").over(
            Window.partitionBy("stretch.conv_id").orderBy("stretch.number")
        )
        offsets_df = (
            edits_df.groupBy("stretch")
            .count()
            .select("stretch", (cumulative_count - F.col("count")).alias("start"))
        )
        step = (F.col("start") + F.col("step")).alias("step")
        return materialized(
            edits_df.join(offsets_df, "stretch").select(
                "stretch.conv_id", step, *edits_df.columns[2:]
            )
        )


def _build_edit_tables(
    turns_df: DataFrame, costs: RepairCosts, leg_turns: int
) -> list[DataFrame]:
    """Return an edit table for single-segment conversations, followed by one for longer conversations if any exist."""
    if min(costs[:3]) < 1 or costs.truncated < 0 or leg_turns < 1:
        raise ValueError("every change must cost something, and a leg must hold a turn")
    sanitized_columns = [
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(" ")))
        for name in ("role", "text")
    ]
    rows = turns_df.select(
        "conv_id", F.col("turn").cast("long"), *sanitized_columns
    ).toDF("conv_id", "turn", "role", "text")
    trellis = Trellis(costs)
    long_ids_df = (
        rows.groupBy(F.col("conv_id").alias("crowded_id"))
        .count()
        .filter(F.col("count") > leg_turns)
    )
    if long_ids_df.isEmpty():
        return [_compute_unsegmented_edits(rows, trellis)]
    long_ids_df = broadcast_if_small(materialized(long_ids_df.drop("count")))
    join_condition = F.col("conv_id").eqNullSafe(F.col("crowded_id"))
    short_df, long_df = (
        rows.join(long_ids_df, join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return [
        _compute_unsegmented_edits(short_df, trellis),
        _compute_segmented_edits(long_df, trellis, leg_turns),
    ]


def compute_edits(
    turns_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    leg_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Compute the minimum-cost edit sequence for each conversation, with one row per edit, numbered by ``step``.

    ``edit`` is K (keep), R (reassign role), D (delete) or I (insert an empty turn). Each row has the edit's ``cost``,
    the input's ``turn``, ``fault`` and ``given_role`` (all null for I), and the repaired ``role`` (null for D) and
    ``text``. Cost ties are broken by the lexicographic order of the edit codes.

    Roles are matched by their first letter. A turn's fault is the first that applies: 'blank' if it contains only ASCII
    whitespace, 'duplicate' if an earlier turn has the same role and text, and 'truncated' if it lacks sentence-ending
    punctuation. Blank and duplicate turns are always deleted.

    Turns are ordered by ``turn`` (nulls first), then role and text, so duplicate rows are adjacent. A null role or text
    is treated as a single space, and null IDs form one conversation. Texts are read in full, other columns are ignored,
    empty input produces empty output, and ``leg_turns`` does not affect the result.
    """
    return union_all(_build_edit_tables(turns_df, costs, leg_turns))


def repair(
    turns_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    leg_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Apply the edits from :func:`compute_edits`. The output ``turn`` is the edit's step, so it may have gaps."""
    retained_df = compute_edits(turns_df, costs, leg_turns).filter(
        F.col("edit") != DELETE
    )
    return retained_df.select("conv_id", F.col("step").alias("turn"), "role", "text")


def _summarize_edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    metrics = Counter()
    edit_codes = bytearray()
    digest = hashlib.sha256()
    prev_turn, prev_role, separator = None, None, ""
    for _, _, edit_code, cost, turn, fault, given_role, role, text in rows:
        edit_codes += edit_code.encode()
        metrics["cost"] += cost
        if edit_code != DELETE:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
        if edit_code != INSERT:
            metrics[fault] += 1
            metrics["illegal"] += (
                prev_role is not None
                and prev_role[:1] + given_role[:1] not in VALID_ROLE_TRANSITIONS
            )
            metrics["gaps"] += 0 if prev_turn is None else max(0, turn - prev_turn - 1)
            prev_turn, prev_role = turn, given_role
    yield *[
        min(metrics[name], 2**63 - 1) for name in _SUMMARY_METRICS
    ], edit_codes.decode(), digest.hexdigest()


def audit(
    turns_df: DataFrame,
    expected_df: DataFrame | None = None,
    costs: RepairCosts = RepairCosts(),
    leg_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Summarize each conversation's edits in one row. Edge cases are handled as in :func:`compute_edits`.

    ``gaps`` counts missing turn numbers between the minimum and maximum, ``blank``, ``duplicate`` and ``truncated``
    count turns with each fault, and ``illegal`` counts invalid role transitions. ``audit`` holds the edit codes, and
    ``repaired_sha256`` is the hash of the repaired turns as ``role:text`` lines. The hash must be computed
    sequentially, so a conversation's final edits stream through a single task, which buffers only the edit codes.

    Every ``conv_id`` in ``expected_df`` gets a row. Those without turns have zero metrics, an empty ``audit`` and the
    hash of the empty string.
    """
    schema = ", ".join(
        [
            *[f"{name} long" for name in _SUMMARY_METRICS],
            "audit string, repaired_sha256 string",
        ]
    )
    unsegmented_df, *segmented_dfs = _build_edit_tables(turns_df, costs, leg_turns)
    sorted_dfs = [
        unsegmented_df,
        *[_repartition_and_sort(df, "conv_id", "step") for df in segmented_dfs],
    ]
    summary_df = union_all(
        _map_sorted_groups(df, _summarize_edits, schema) for df in sorted_dfs
    )
    if expected_df is None:
        return summary_df
    expected_ids_df = expected_df.select(
        F.col("conv_id").alias("expected_id")
    ).distinct()
    joined_df = summary_df.join(
        expected_ids_df, F.col("conv_id").eqNullSafe(F.col("expected_id")), "full"
    )
    defaults = dict.fromkeys(_SUMMARY_METRICS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        joined_df.withColumn("conv_id", F.coalesce("conv_id", "expected_id"))
        .drop("expected_id")
        .fillna(defaults)
    )
