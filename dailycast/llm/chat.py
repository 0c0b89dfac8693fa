"""Chat formatting: repair the order of roles at least cost, then render the turns for training.

A legal conversation starts with a system or a user turn; users and assistants then take
turns. Dynamic programming over this automaton picks for each turn whether to keep its
role, give it another one, merge it into the turn before, or put an empty turn before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.llm.texts import read_table, with_text_columns

ROLES = ("system", "user", "assistant")
#: The roles that may follow each state; a state is the role of the last turn written.
NEXT = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES = tuple(NEXT)
MERGE, RELABEL, NAME, INSERT, SYSTEM = 1, 2, 1, 3, 3
#: Turns are repaired in parts of so many turn numbers, so that no conversation has to fit into one task.
PART_TURNS = 1024
FAR = 10**9


def choices(state: str, role: str | None):
    """(cost, next state, action, role to write, empty turn to put before) for a turn read in ``state``.

    A role that is none of the three costs NAME to replace, another one RELABEL, and
    SYSTEM comes on top where a text is made instructions that it was not.
    """
    for new in ROLES:
        change = 0 if new == role else (RELABEL if role in ROLES else NAME) + SYSTEM * (new == "system")
        action = "keep" if new == role else "relabel"
        if new in NEXT[state]:
            yield change, new, action, new, None
        if new == state:
            yield change + MERGE, new, "merge", new, None
        for empty in NEXT[state]:
            if new in NEXT[empty]:
                yield change + INSERT, new, action, new, empty


def cheapest(roles: list[str | None], entry: str) -> dict[str, tuple[int, list[tuple]]]:
    """For each state to end in: the least cost from ``entry`` and the choices made. Ties go to the first choice."""
    best = {entry: (0, None)}
    for role in roles:
        reached: dict[str, tuple[int, tuple]] = {}
        for state, (cost, path) in best.items():
            for more, after, *what in choices(state, role):
                if cost + more < reached.get(after, (FAR,))[0]:
                    reached[after] = (cost + more, (path, what))
        best = reached
    out = {}
    for state, (cost, path) in best.items():
        steps = []
        while path:
            path, what = path
            steps.append(what)
        out[state] = cost, steps[::-1]
    return out


def rendered(turns: list[tuple[str | None, str | None]], steps: list[list], opened: bool, last: bool) -> str:
    """The repaired turns as text; a turn is closed where the next one starts, so that parts can be joined.

    Markers inside a text are taken apart, so that no text can open or close a turn.
    """
    out = []
    for (_, text), (action, role, empty) in zip(turns, steps):
        text = (text or "").replace("<|", "< |")
        if action == "merge":
            out.append(f"\n{text}")
            continue
        if opened:
            out.append("<|end|>\n")
        if empty:
            out.append(f"<|{empty}|>\n<|end|>\n")
        out.append(f"<|{role}|>\n{text}")
        opened = True
    return "".join(out) + "<|end|>\n" * last


def repair_roles(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Conversations (conv_id, turn, role, text) repaired and rendered, one row for each.

    Returns conv_id, n_turns, cost, actions (one per turn) and rendered. Long conversations
    are repaired in parts of ``part_turns`` turn numbers, which doesn't change the result. Rows that repeat in all four columns count once; turns with the same
    number are ordered by role and text; turns without a number come first. A null or
    unknown role gets one that fits, a null text is empty, and a null conv_id is a
    conversation of its own. Costs add up over all parts to the least for the whole.
    """
    turn = F.struct("turn", "role", "text")
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-(2**62))).cast("bigint").alias("part")
    parts = (
        turns.select("conv_id", "turn", "role", "text")
        .distinct()
        .groupBy("conv_id", part)
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )

    def summaries():
        def compute(turns):
            roles = [t["role"] for t in turns]
            costs = []
            for entry in STATES:
                ends = cheapest(roles, entry)
                costs.append([ends[s][0] if s in ends else FAR for s in STATES])
            return (costs,)

        return compute

    def routes():
        def compute(parts):
            best: dict[int, tuple[int, tuple | None]] = {0: (0, None)}
            for p in parts:
                reached: dict[int, tuple[int, tuple]] = {}
                for entry, (cost, path) in best.items():
                    for end, more in enumerate(p["costs"][entry]):
                        if more < FAR and cost + more < reached.get(end, (FAR * FAR,))[0]:
                            reached[end] = cost + more, (path, (p["part"], entry, end))
                best = reached
            path, out = min(best.values(), key=lambda x: x[0])[1], []
            while path:
                path, (number, entry, end) = path
                out.append({"part": number, "entry": entry, "end": end, "last": not out})
            return (out,)

        return compute

    def texts():
        def compute(turns, entry, end, last):
            cost, steps = cheapest([t["role"] for t in turns], STATES[entry])[STATES[end]]
            text = rendered([(t["role"], t["text"]) for t in turns], steps, entry > 0, last)
            actions = [("insert+" if empty else "") + action for action, _, empty in steps]
            return len(turns), cost, actions, text

        return compute

    costs = with_text_columns(parts, "costs array<array<bigint>>", summaries, ("turns",), ("turns",))
    together = costs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts"))
    routed = with_text_columns(
        together, "route array<struct<part:bigint,entry:int,end:int,last:boolean>>", routes, ("parts",), ("parts",)
    ).select("conv_id", F.inline("route"))
    chosen = parts.alias("p").join(
        routed.alias("r"), F.expr("p.conv_id <=> r.conv_id AND p.part = r.part")
    ).select("p.conv_id", "p.part", "turns", "entry", "end", "last")
    done = with_text_columns(
        chosen,
        "n_turns bigint, cost bigint, actions array<string>, rendered string",
        texts,
        ("turns", "entry", "end", "last"),
        ("turns", "entry", "end", "last"),
    )
    ordered = F.sort_array(F.collect_list(F.struct("part", "actions", "rendered"))).alias("parts")
    whole = done.groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), F.sum("cost").alias("cost"), ordered)
    return whole.select(
        "conv_id",
        "n_turns",
        "cost",
        F.flatten("parts.actions").alias("actions"),
        F.array_join("parts.rendered", "").alias("rendered"),
    )


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored conversations with their roles repaired, rendered for training."""
    return repair_roles(read_table(spark, data_dir, "conversations"))
