"""Brute-force reference implementations of conversation repair and spelling variant grouping."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import cache
from itertools import pairwise


def min_cost_repair(
    turns: tuple[tuple[str, str, str | None], ...], costs=(2, 3, 2, 1)
) -> tuple[int, str, tuple]:
    """Return the cost, edit script and output lines of the minimum-cost repair of (role, text, fault) turns."""
    relabel_cost, delete_cost, insert_cost, truncation_cost = costs

    @cache
    def search(index: int, initials: str, consecutive_inserts: int) -> tuple:
        if not re.fullmatch("s?(ua)*u?", initials):
            return (float("inf"), "", ())
        candidates = [
            (
                (
                    0
                    if index == len(turns) and re.fullmatch("(s?(ua)+)?", initials)
                    else float("inf")
                ),
                "",
                (),
            )
        ]

        def try_edit(op: str, cost: int, role: str | None, text: str) -> None:
            initial = "" if role is None else role[:1] or "?"
            rest = search(
                index + (op != "I"),
                initials + initial,
                consecutive_inserts + 1 if op == "I" else 0,
            )
            candidates.append(
                (
                    cost + rest[0],
                    op + rest[1],
                    rest[2] if role is None else (f"{role}:{text}", *rest[2]),
                )
            )

        for role in ("user", "assistant") if consecutive_inserts < 3 else ():
            try_edit("I", insert_cost, role, "")
        for original_role, text, fault in turns[index : index + 1]:
            try_edit("D", delete_cost, None, "")
            for op, cost, role in (
                ("K", 0, original_role),
                ("R", relabel_cost, "user"),
                ("R", relabel_cost, "assistant"),
            ):
                if fault not in ("blank", "duplicate"):
                    try_edit(
                        op, cost + truncation_cost * (fault == "truncated"), role, text
                    )
        return min(candidates)

    return search(0, "", 0)


def audit_conversations(rows: Iterable[tuple], conv_ids: Iterable = ()) -> list[tuple]:
    """Return one audit record per conversation from (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    audits = []
    for conv_id, turn, *strings in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, *[" " if s is None else s for s in strings])
        )
    for conv_id, conv_rows in conversations.items():
        turns, turn_numbers = [], {
            turn for is_numbered, turn, *_ in conv_rows if is_numbered
        }
        for *_, role, text in sorted(conv_rows):
            chars = re.findall(r"[^\x20\x09-\x0D]", text)
            is_duplicate = any(turn[:2] == (role, text) for turn in turns)
            fault = (
                "blank"
                if not chars
                else (
                    "duplicate"
                    if is_duplicate
                    else None if chars[-1] in ".!?" else "truncated"
                )
            )
            turns.append((role, text, fault))
        missing_turns = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            sum(turn[2] == fault for turn in turns)
            for fault in ("blank", "duplicate", "truncated")
        ]
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, edit_script, lines = min_cost_repair(tuple(turns))
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        audits.append(
            (
                conv_id,
                missing_turns,
                *fault_counts,
                invalid_transitions,
                cost,
                edit_script,
                digest,
            )
        )
    return sorted(audits, key=repr)


def find_spelling_variants(
    counts: Mapping[str, int], min_ratio: int = 10
) -> list[tuple]:
    """Find spelling variants by trying every single-character deletion and substitution.

    Return (word, canonical form, root, count, neighbor count, canonical form count) for each word.
    """
    neighbors = defaultdict(set)
    alphabet = set("".join(counts))
    for word in counts:
        for pos in range(len(word)):
            for candidate in (
                word[:pos] + letter + word[pos + 1 :] for letter in ("", *alphabet)
            ):
                if candidate != word and candidate in counts:
                    neighbors[word].add(candidate)
                    neighbors[candidate].add(word)
    top_neighbor = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbors.items()
    }
    canonical = {
        word: neighbor
        for word, neighbor in top_neighbor.items()
        if counts[neighbor] >= min_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(canonical[word]) if word in canonical else word

    rows = [
        (
            w,
            canonical.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(canonical.get(w)),
        )
        for w, n in counts.items()
    ]
    return sorted(rows, key=repr)
