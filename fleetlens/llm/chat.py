"""Repair the turns of conversations at least cost, and render them for training.

A legal conversation is an optional system turn, then user and assistant turns
in alternation, the user first. Each turn may keep its role or take another;
it may continue the turn before it, or follow an inserted empty turn. Dynamic
programming over the role of the last turn finds the cheapest repair.

Long conversations are cut into blocks of turns. A block is first reduced to
its cost from each role to each role; once these are chained, every block knows
where its part of the best repair starts and ends, and is rendered by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import stored

BLOCK_TURNS = 1000
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {number: name for name, number in ROLES.items()}
#: The turn that must stand between two roles, where one turn is enough to make the step legal.
BETWEEN = {(START, ASSISTANT): USER, (SYSTEM, ASSISTANT): USER, (USER, USER): ASSISTANT, (ASSISTANT, ASSISTANT): USER}
LEGAL = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}


@dataclass(frozen=True)
class RepairCosts:
    """Cost of joining a turn to the one before, of changing a role, of naming an unknown one, and of an empty turn."""

    merge: int = 1
    relabel: int = 2
    name: int = 1
    insert: int = 3


def turn_options(state: int, role: str | None, costs: RepairCosts) -> list[tuple[int, int, str]]:
    """``(cost, next state, how)`` of each way to read a turn; how is keep, merge or insert."""
    found = []
    for new, name in NAMES.items():
        cost = 0 if role == name else costs.relabel if role in ROLES else costs.name
        if (state, new) in LEGAL:
            found.append((cost, new, "keep"))
        if state == new:
            found.append((cost + costs.merge, new, "merge"))
        if (state, new) in BETWEEN:
            found.append((cost + costs.insert, new, "insert"))
    return found


def best_repairs(roles: list[str | None], start: int, costs: RepairCosts) -> dict[int, tuple[int, list[tuple[int, str]]]]:
    """For each role the last turn can have: the least cost, and the role and reading of each turn.

    On equal costs the option listed first in ``turn_options`` from the lowest state wins.
    """
    totals, steps = {start: 0}, []
    for role in roles:
        best: dict[int, tuple[int, int, str]] = {}
        for state in sorted(totals):
            for cost, new, how in turn_options(state, role, costs):
                if new not in best or totals[state] + cost < best[new][0]:
                    best[new] = (totals[state] + cost, state, how)
        totals = {new: cost for new, (cost, _, _) in best.items()}
        steps.append(best)
    repairs = {}
    for last, total in totals.items():
        path, state = [], last
        for best in reversed(steps):
            path.append((state, best[state][2]))
            state = best[state][1]
        repairs[last] = (total, path[::-1])
    return repairs


def render(texts: list[str | None], start: int, path: list[tuple[int, str]], final: bool) -> str:
    """A block's part of the rendered conversation; a turn is closed when the next one opens, or at the end."""
    out, before = [], start
    for text, (role, how) in zip(texts, path, strict=True):
        text = (text or "").replace("<|", "< |")  # a text cannot open or close a turn
        if how == "merge":
            out.append("\n" + text)
        else:
            out.append("<|end|>\n" * (before != START))
            if how == "insert":
                out.append(f"<|{NAMES[BETWEEN[before, role]]}|>\n<|end|>\n")
            out.append(f"<|{NAMES[role]}|>\n{text}")
        before = role
    return "".join(out) + "<|end|>\n" * final


def format_chats(turns: DataFrame, costs: RepairCosts = RepairCosts(), block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Conversations with legal turns, rendered as text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Returns one row per conversation and block of turns:
    ``conv_id``, ``part``, ``n_turns``, ``n_merged``, ``n_relabelled``,
    ``n_inserted``, ``cost`` and ``rendered``; the parts of a conversation in
    order make its text. Repeated rows count once; turns of one number follow
    each other by role and text. Null roles and unknown ones can take any
    role, null text is empty, rows without ``conv_id`` form one conversation,
    and a null turn number comes first.
    """
    part = F.coalesce(F.floor(F.col("turn") / block_turns), F.lit(-1)).cast("bigint")
    blocks = stored(
        turns.select("conv_id", part.alias("part"), F.struct("turn", "role", "text").alias("t")).distinct()
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
        .select("conv_id", "part", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")),
        turns.sparkSession,
        "chat-blocks",
    )

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            known: dict[tuple, list] = {}
            for roles in map(tuple, rows["roles"]):
                if roles not in known:
                    known[roles] = [(a, b, cost) for a in range(4) for b, (cost, _) in best_repairs(list(roles), a, costs).items()]
            yield pd.DataFrame({"conv_id": rows["conv_id"], "part": rows["part"], "steps": [known[tuple(x)] for x in rows["roles"]]})

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for conv_id, parts in zip(rows["conv_id"], rows["parts"], strict=True):
                totals, back = {START: 0}, []
                for block in parts:
                    best: dict[int, tuple[int, int]] = {}
                    for step in block["steps"]:
                        a, b, cost = step["a"], step["b"], step["cost"]
                        if a in totals and (b not in best or totals[a] + cost < best[b][0]):
                            best[b] = (totals[a] + cost, a)
                    totals = {b: cost for b, (cost, _) in best.items()}
                    back.append(best)
                end, final = min(totals, key=lambda s: (totals[s], s)), True
                for block, best in zip(reversed(parts), reversed(back), strict=True):
                    out.append((conv_id, block["part"], best[end][1], end, final))
                    end, final = best[end][1], False
            yield pd.DataFrame(out, columns=["conv_id", "part", "start", "end", "final"])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for row in rows.itertuples():
                cost, path = best_repairs(list(row.roles), row.start, costs)[row.end]
                how = [x for _, x in path]
                relabelled = sum(NAMES[new] != old for (new, _), old in zip(path, row.roles, strict=True))
                text = render(list(row.texts), row.start, path, row.final)
                out.append((row.conv_id, row.part, len(path), how.count("merge"), relabelled, how.count("insert"), cost, text))
            yield pd.DataFrame(out, columns=["conv_id", "part", "n_turns", "n_merged", "n_relabelled", "n_inserted", "cost", "rendered"])

    conv_id = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, part bigint"
    steps = blocks.select("conv_id", "part", "roles").mapInPandas(reduce, f"{conv_id}, steps array<struct<a int, b int, cost bigint>>")
    chained = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "steps"))).alias("parts"))
    ends = chained.mapInPandas(chain, f"{conv_id}, start int, end int, final boolean").withColumnsRenamed({"conv_id": "_conv", "part": "_part"})
    placed = blocks.join(ends, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part"))).drop("_conv", "_part")
    return placed.mapInPandas(write, f"{conv_id}, n_turns bigint, n_merged bigint, n_relabelled bigint, n_inserted bigint, cost bigint, rendered string")
