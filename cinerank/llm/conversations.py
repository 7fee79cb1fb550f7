"""Repairing the turn structure of conversations.

A well-formed conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  The cheapest edits that make it so are found by
divide and conquer: a forward pass over the first half gives the least cost of
reaching each of four states (nothing yet, after a system, user or assistant
turn), a backward pass over the second half the least cost of finishing from each.
Where the two meet, the best state splits the problem, and both halves are solved
in the same way, so no table of the whole conversation is kept.

Of equally cheap repairs the one whose edits come first in the alphabet is taken.
A pass therefore also ranks its states by their edits so far.

Turns are sorted over all tasks and handled in fragments of at most ``FRAGMENT``
turns.  Fragments are reduced to what they cost between any two states, which
decides where each begins and ends; so a conversation of any length is spread out.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.texts import map_columns
from cinerank.session import materialise

FRAGMENT = 4096
SPACE = r"\x20\x09-\x0D"
#: States, and the turn that an insertion or a new role adds in each.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [USER, USER, ASSISTANT, USER]
#: Cost and edits that finish a conversation.
ENDING = [(0, ""), (6, "II"), (3, "I"), (0, "")]
FAR = 1 << 40
#: A turn is one letter: the initial of its role (x for other roles), in capitals
#: if its text is cut off, or a digit in the same order if it must go.
INITIALS = "suax"
LETTERS = INITIALS + INITIALS.upper() + "1234"
LEGAL = {"su", "ua", "au"}


def moves_of(letter: str) -> list[tuple[int, int, int, str]]:
    """``(from, to, cost, edits)`` of everything that can be done with a turn,
    insertions before it included."""
    kept_from = {"s": [NOTHING], "u": [NOTHING, SYSTEM, ASSISTANT], "a": [USER]}
    best: dict = {}
    for state in range(4):
        at, cost, edits = state, 0, ""
        for _ in range(3):  # more insertions would only come back to a state
            options = [(at, cost + 4, edits + "D")]
            if letter.isalpha():
                more = cost + 3 * letter.isupper()
                options.append((NEXT[at], more + 3, edits + "R"))
                if at in kept_from.get(letter.lower(), []):
                    options.append((1 + INITIALS.index(letter.lower()), more, edits + "K"))
            for to, total, done in options:
                best[state, to] = min(best.get((state, to), (FAR, "")), (total, done))
            at, cost, edits = NEXT[at], cost + 3, edits + "I"
    return [(a, b, cost, edits) for (a, b), (cost, edits) in best.items()]


MOVES = {letter: moves_of(letter) for letter in LETTERS}


def forward(turns: str, state: int) -> tuple[list[int], list[int]]:
    """Least cost of each state after ``turns``, and the rank of its edits.

    Edits of the same number of turns never begin with one another, so the rank
    holds whatever follows."""
    cost, rank = [FAR] * 4, [0] * 4
    cost[state] = 0
    for letter in turns:
        best = [(FAR, 4, "")] * 4
        for a, b, more, edits in MOVES[letter]:
            if cost[a] < FAR:
                best[b] = min(best[b], (cost[a] + more, rank[a], edits))
        cost = [entry[0] for entry in best]
        order = sorted(range(4), key=lambda b: best[b][1:])
        rank = [order.index(b) for b in range(4)]
    return cost, rank


def backward(turns: str, cost: list[int]) -> list[int]:
    """Least cost from each state over ``turns``, if ``cost`` follows."""
    for letter in reversed(turns):
        before = [FAR] * 4
        for a, b, more, _ in MOVES[letter]:
            before[a] = min(before[a], more + cost[b])
        cost = before
    return cost


def crossing(cost: list[int], rank: list[int], rest: list[int]) -> int:
    """The state in which the two passes meet."""
    return min(range(4), key=lambda state: (cost[state] + rest[state], rank[state]))


@lru_cache(maxsize=100_000)
def edits_between(turns: str, start: int, end: int) -> tuple[str, ...]:
    """The edits of each turn on the best way from one state to another."""
    if len(turns) == 1:
        return (next(edits for a, b, _, edits in MOVES[turns] if (a, b) == (start, end)),)
    half = len(turns) // 2
    rest = backward(turns[half:], [0 if state == end else FAR for state in range(4)])
    middle = crossing(*forward(turns[:half], start), rest)
    return edits_between(turns[:half], start, middle) + edits_between(turns[half:], middle, end)


@lru_cache(maxsize=100_000)
def summary(turns: str) -> tuple[list[int], int]:
    """Costs and ranks between all states in a row, and neighbours out of order."""
    initials = [INITIALS[LETTERS.index(letter) % 4] for letter in turns]
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    return [n for state in range(4) for part in forward(turns, state) for n in part], illegal


def route(fragments: list[list[int]]) -> tuple[int, list[int]]:
    """The least cost of a conversation and the states between its fragments,
    from the numbers that :func:`summary` gives for each."""
    rest = [[cost for cost, _ in ENDING]]
    for numbers in reversed(fragments):
        rest.append([min(numbers[8 * a + b] + rest[-1][b] for b in range(4)) for a in range(4)])
    rest.reverse()
    states = [NOTHING]
    for numbers, after in zip(fragments, rest[1:]):
        at = 8 * states[-1]
        states.append(crossing(numbers[at:at + 4], numbers[at + 4:at + 8], after))
    return rest[0][NOTHING], states


def roles_after(edits: tuple[str, ...], state: int, turns: str) -> list[str]:
    """Initials of the turns that each turn's edits leave."""
    made = []
    for done, letter in zip(edits, turns):
        initials = ""
        for edit in done:
            if edit != "D":
                state = 1 + INITIALS.index(letter.lower()) if edit == "K" else NEXT[state]
                initials += INITIALS[state - 1]
        made.append(initials)
    return made


def judged(turns: DataFrame) -> DataFrame:
    """All turns in order, written: their place ``at``, ``fault`` and ``letter``.
    Turns with the same number go by role and text."""
    blank_for_null = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        blank_for_null("role"), blank_for_null("text"))
    same = F.unhex(F.md5(F.concat_ws("\x00", F.coalesce(F.col("conv_id").cast("string"), F.lit("")),
                                     "role", "text")))
    rows = (rows.withColumn("same", same).withColumn("_row", F.monotonically_increasing_id())
            .repartitionByRange("conv_id", "turn", "role", "same", "_row")
            .sortWithinPartitions("conv_id", "turn", "role", "same").drop("_row"))
    rows = materialise(rows.withColumn("at", F.monotonically_increasing_id()), "turns")
    first = (rows.groupBy("same").agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .filter("n > 1").drop("n"))
    initial = F.substr("role", F.lit(1), F.lit(1))
    kind = F.when(initial.isin(*INITIALS[:3]), F.instr(F.lit(INITIALS), initial)).otherwise(4)
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank")
             .when(F.col("at") > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated").otherwise("none"))
    row = F.when(F.col("fault").isin("blank", "duplicate"), 8).when(F.col("fault") == "truncated", 4).otherwise(0)
    return (rows.join(first, "same", "left").withColumn("fault", fault)
            .withColumn("letter", F.substr(F.lit(LETTERS), (row + kind).cast("int"), F.lit(1)))
            .drop("same", "first"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations of ``conv_id, turn, role, text``.

    Returns the repaired turns (``conv_id``, ``at``, ``nth``, ``edit``, ``role``,
    ``text``; ordered by ``at`` and ``nth``) and a report by conversation.

    Edits: keep a turn (free), give it the role user or assistant (3), delete it
    (4), insert an empty user or assistant turn (3).  Blank turns and ones that
    repeat an earlier role and text must go; a turn that stays although its text
    does not end in ``.``, ``!`` or ``?`` costs 3 more.  The report counts the first
    fault of each turn, missing turn numbers (``gaps``) and neighbours whose roles
    cannot follow each other (``illegal``), and gives ``cost`` and ``audit``, the
    initials of the edits.  Nulls count as one space; turns without a number come
    first, and those without ``conv_id`` are one conversation.
    """
    rows = materialise(judged(turns), "judged_turns")
    letters = F.sort_array(F.collect_list(F.struct("at", "letter")))
    fragments = (rows.groupBy("conv_id", F.expr(f"at div {FRAGMENT}").alias("_part"))
                 .agg(F.min("at").alias("start"), letters.alias("rows"))
                 .select("conv_id", "start", F.array_join("rows.letter", "").alias("turns")))

    def summarised(conv_id: pa.Array, start: pa.Array, texts: pa.Array) -> list:
        numbers, illegal = zip(*map(summary, texts.to_pylist()))
        return [conv_id, start, texts, list(numbers), list(illegal)]

    fragments = materialise(map_columns(fragments, summarised, {
        "conv_id": "long", "start": "long", "turns": "string", "numbers": "array<long>",
        "illegal": "long"}), "fragments")

    part = F.struct("start", "numbers", "illegal", F.substr("turns", F.lit(1), F.lit(1)).alias("first"),
                    F.expr("right(turns, 1)").alias("last"))
    whole = fragments.groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts")).select(
        "conv_id", "parts.start", "parts.numbers", "parts.illegal", "parts.first", "parts.last")

    def routed(conv_id, start, numbers, illegal, first, last) -> list:
        costs, states = zip(*map(route, numbers.to_pylist()))
        wrong = [sum(inside) + sum(summary(a + b)[1] for a, b in zip(ends, begins[1:]))
                 for inside, begins, ends in zip(illegal.to_pylist(), first.to_pylist(), last.to_pylist())]
        return [conv_id, start, list(states), list(costs), wrong]

    routes = materialise(map_columns(whole, routed, {
        "conv_id": "long", "start": "array<long>", "states": "array<long>", "cost": "long",
        "illegal": "long"}), "routes")
    ends = routes.select(F.posexplode("start").alias("i", "start"), "states").select(
        "start", F.col("states")[F.col("i")].alias("a"), F.col("states")[F.col("i") + 1].alias("b"),
        (F.col("i") + 2 == F.size("states")).alias("last"))

    def edited(conv_id, start, texts, a, b, last) -> list:
        edits, made = [], []
        for letters, begin, end, final in zip(*(c.to_pylist() for c in (texts, a, b, last))):
            done = edits_between(letters, begin, end)
            roles = roles_after(done, begin, letters)
            if final:
                done = (*done[:-1], done[-1] + ENDING[end][1])
                roles[-1] += {SYSTEM: "ua", USER: "a"}.get(end, "")
            edits.append(list(done))
            made.append(roles)
        return [conv_id, start, edits, made]

    edits = materialise(map_columns(
        fragments.join(ends, "start").select("conv_id", "start", "turns", "a", "b", "last"), edited,
        {"conv_id": "long", "start": "long", "edits": "array<string>", "made": "array<string>"}), "edits")

    by_turn = edits.select("start", F.posexplode(F.arrays_zip("edits", "made")).alias("i", "x")).select(
        (F.col("start") + F.col("i")).alias("at"), F.regexp_replace("x.edits", "D", "").alias("edits"),
        F.col("x.made").alias("made"))
    letter = lambda name: F.substr(name, F.col("nth"), F.lit(1))
    new_role = F.when(letter("made") == "u", "user").otherwise("assistant")
    repaired = (rows.join(by_turn.filter("made <> ''"), "at")
                .withColumn("nth", F.explode(F.sequence(F.lit(1), F.length("made"))))
                .withColumn("edit", letter("edits"))
                .select("conv_id", "at", "nth", "edit",
                        F.when(F.col("edit") == "K", F.col("role")).otherwise(new_role).alias("role"),
                        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text")))

    audits = edits.groupBy("conv_id").agg(F.array_join(F.flatten(F.sort_array(F.collect_list(
        F.struct("start", "edits"))).getField("edits")), "").alias("audit"))
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    numbers = rows.groupBy("conv_id", "turn").agg(*faults).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")])
    # Joined by grouping, so that turns without a conversation id find each other too.
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    parts = [numbers, routes.select("conv_id", "illegal", "cost"), audits]
    report = parts[0].unionByName(parts[1], True).unionByName(parts[2], True).groupBy("conv_id").agg(
        *[F.max(name).alias(name) for name in columns])
    return repaired, report
