"""Tests for conversation repair. All chat turns are synthetic."""

import random
from itertools import batched

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from layover import session
from layover.llm import conversations, survivors
from layover.llm.legs import TrellisStateSpace
from layover.llm.survivors import RepairCosts, ViterbiSearch, Trellis
from tests.llm import plain
from tests.support import get_physical_plan, collect_sorted

EDGE_CASE_TURNS = [
    (900, None, None, None),
    (900, None, "user", "No number."),
    (900, -5, "", "No role!"),
    (900, 10**12, "assistant", "long " * 200_000 + "end?\t\n"),
    (901, 0, "system", "Alone."),
    (902, 1, "user", "Twice."),
    (902, 1, "user", "Twice."),
    (902, 1, "agent", "Same turn. 梦"),
    (902, 2, "User", " "),
    (None, 0, "assistant", "No id."),
]


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(("fault", "Cost", "edit", "expected_id"), F.lit("extra"))
    )


def run_repair_search(
    turns: list[tuple[str, bool]], costs: RepairCosts = RepairCosts()
) -> tuple[str, int]:
    """Run the Viterbi search and return the edit script and the peak number of turns pending a decision."""
    search, emitted, max_pending = ViterbiSearch(Trellis(costs)), [], 0
    for index, turn in enumerate(turns):
        emitted += search.advance(index, *turn)
        max_pending = max(max_pending, index + 1 - len(emitted))
    emitted += search.finish()
    assert [index for _, index in emitted] == [*range(len(turns)), None]
    return "".join(edits for edits, _ in emitted), max_pending


@settings(max_examples=400, deadline=None)
@given(
    strategies.lists(
        strategies.tuples(strategies.sampled_from("uuaas?-"), strategies.booleans()),
        max_size=12,
    ),
    strategies.just(RepairCosts())
    | strategies.builds(
        RepairCosts, *[strategies.integers(1, 6)] * 3, strategies.integers(0, 4)
    ),
)
def test_search_finds_lexicographically_first_min_cost_repair(turns, costs):
    faults = [
        (
            "blank"
            if initial == survivors.UNUSABLE
            else "truncated" if is_truncated else None
        )
        for initial, is_truncated in turns
    ]
    expected = plain.min_cost_repair(
        tuple((turn[0], "", fault) for turn, fault in zip(turns, faults)), costs
    )
    assert run_repair_search(turns, costs)[0] == expected[1]


@settings(max_examples=150, deadline=None)
@given(
    strategies.lists(
        strategies.sampled_from([*survivors.TURN_KINDS, *[("u", False)] * 6]),
        min_size=1,
        max_size=40,
    ),
    strategies.integers(1, 7),
    strategies.just(RepairCosts())
    | strategies.builds(
        RepairCosts, *[strategies.integers(1, 4)] * 3, strategies.integers(0, 2)
    ),
)
def test_segmented_search_matches_single_pass_search(turns, turns_per_segment, costs):
    state_space, segments, emitted = (
        TrellisStateSpace(Trellis(costs)),
        list(batched(turns, turns_per_segment)),
        [],
    )
    for segment, boundary in zip(
        segments, state_space.legs(map(state_space.crossing, segments)), strict=True
    ):
        search = ViterbiSearch(state_space.trellis, boundary.standing)
        emitted += [
            item for turn in segment for item in search.advance(None, *turn)
        ] + search.finish(boundary.ending)
    assert "".join(edits for edits, _ in emitted) == run_repair_search(turns, costs)[0]


def test_search_emits_edits_incrementally_for_long_conversations():
    rng = random.Random(0)
    turns = [
        (rng.choices([role, "u", "-"], [18, 1, 1])[0], rng.random() < 0.1)
        for role in "ua" * 50_000
    ]
    assert run_repair_search(turns)[1] < 25
    assert run_repair_search([("u", False)] + [("-", False)] * 10_000)[1] < 5


def test_tie_is_broken_by_earliest_edits_in_long_ambiguous_sequence():
    assert run_repair_search([("u", False)] * 20_001)[0] == "KI" + "KR" * 10_000
    assert run_repair_search([("u", False)] * 20_000)[0] == "KR" * 10_000


@pytest.mark.parametrize("leg_turns", [conversations.TURNS_PER_SEGMENT, 3])
def test_audit_matches_brute_force_reference(spark, leg_turns):
    rng = random.Random(1)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None]
    texts = ["Yes.", "Why?", "So!\n", "No. ", "cut", "also. cut", "", " \t", None]
    rows = EDGE_CASE_TURNS + [
        (conv_id, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts))
        for conv_id in range(300)
        for _ in range(conv_id % 11)
    ]
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in [*range(300), 0, None]], "conv_id long"
    )
    with session.setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        result = conversations.audit(
            make_turns_df(spark, rows), ids_df, leg_turns=leg_turns
        )
        assert collect_sorted(result) == plain.audit_conversations(rows, range(300))


def test_segmenting_skewed_conversation_produces_same_edits(spark):
    """The conversation has a null ID, a third of its rows duplicate one turn, and its first turn breaks a final tie."""
    skewed_rows = [(None, turn, "user", f"Turn {turn}.") for turn in range(4001)] + [
        (None, 7, "user", "Turn 7.")
    ] * 2000
    turns_df = make_turns_df(
        spark, skewed_rows + [row for row in EDGE_CASE_TURNS if row[0] is not None]
    )
    assert collect_sorted(
        conversations.compute_edits(turns_df, leg_turns=500)
    ) == collect_sorted(conversations.compute_edits(turns_df))


def test_repair_returns_repaired_turns_with_one_shuffle(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "Hi!"),
        ("user", "Bye."),
    ]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(messages)],
        ["conv_id", "turn", "role", "text"],
    )
    repaired_df = conversations.repair(turns_df)
    assert get_physical_plan(repaired_df).count("Exchange") == 1
    assert collect_sorted(repaired_df) == [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi!"),
        (1, 2, "assistant", ""),
        (1, 3, "user", "Hello."),
        (1, 5, "assistant", "Bye."),
    ]
    assert collect_sorted(
        conversations.compute_edits(turns_df).filter("cost > 0"),
        "step",
        "edit",
        "cost",
        "turn",
        "fault",
    ) == [
        (2, "I", 2, None, None),
        (4, "D", 3, 3, "duplicate"),
        (5, "R", 2, 4, None),
    ]
    empty_df = make_turns_df(spark, [])
    assert (
        conversations.audit(empty_df).isEmpty()
        and conversations.repair(empty_df).isEmpty()
    )
