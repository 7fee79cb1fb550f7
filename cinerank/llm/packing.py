"""Packing documents into token sequences of fixed capacity.

How pieces fill sequences depends only on how many pieces there are of each
length, and there are at most ``capacity`` lengths.  So the search for good
fillings works on that small table, whatever the size of the corpus, and Spark
then deals the pieces out to the places that the plan has for their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import materialise


def cut_pieces(tokens: DataFrame, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens from ``doc_id``, ``ids``: only
    longer documents are cut, and all their pieces but the last are full."""
    size = F.expr("cast(length(ids) div 4 as bigint)")
    cut = tokens.withColumn("piece", F.explode(
        F.sequence(F.lit(0), F.expr(f"cast((length(ids) div 4 - 1) div {capacity} as int)"))))
    start = F.col("piece").cast("long") * capacity
    return cut.select("doc_id", "piece", start.alias("start"),
                      F.least(F.lit(capacity), size - start).cast("long").alias("length"),
                      F.col("ids").substr((start * 4 + 1).cast("int"),
                                          F.lit(capacity * 4)).alias("ids"))


def least_sequences(histogram: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing can go below.

    Pieces over half a sequence need one each.  For every ``k``, pieces of ``k``
    tokens or more fit only beside those that leave ``k`` tokens free.
    """
    number = np.zeros(capacity + 1, np.int64)
    number[list(histogram)] = list(histogram.values())
    pieces, tokens = np.cumsum(number), np.cumsum(number * np.arange(capacity + 1))
    half = capacity // 2
    k = np.arange(half + 1)
    free = (pieces[capacity - k] - pieces[half]) * capacity - tokens[capacity - k] + tokens[half]
    short = tokens[half] - tokens[np.maximum(k - 1, 0)]
    return int((pieces[-1] - pieces[half] + np.maximum(0, -((free - short) // capacity))).max())


def best_fit(histogram: dict[int, int], capacity: int) -> list[tuple]:
    """``(times, lengths)`` of every filling when the longest pieces go first,
    each into the fullest sequence that has room for it."""
    rooms, groups = [], {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            each = min(room // length, left)
            times, filling = groups[room].pop() if at < len(rooms) else (left // each, ())
            used = min(times, left // each)
            if used < times:
                groups[room].append((times - used, filling))
            elif at < len(rooms) and not groups[room]:
                del groups[room], rooms[at]
            left -= used * each
            room -= each * length
            if room not in groups:
                groups[room] = []
                insort(rooms, room)
            groups[room].append((used, filling + (length,) * each))
    return [group for same in groups.values() for group in same]


def fillings(room: int, counts: dict[int, int], waste: int):
    """All ways to fill ``room`` but for ``waste`` tokens at most: the fullest
    first, and of these the ones with the longest pieces."""
    lengths = sorted((n for n, count in counts.items() if count and n <= room), reverse=True)
    within = (1 << room + 1) - 1
    sums = [1]  # bit s: some of the lengths from here on add up to s
    for n in reversed(lengths):
        reached, copies, step = sums[-1], min(counts[n], room // n), 1
        while copies:
            step = min(step, copies)
            reached |= reached << n * step & within
            copies, step = copies - step, step * 2
        sums.append(reached)
    sums.reverse()
    for total in range(room, max(room - waste, 0) - 1, -1):
        stack = [(total, 0, ())] if sums[0] >> total & 1 else []
        while stack:
            left, at, chosen = stack.pop()
            if not left:
                yield chosen
                continue
            n = lengths[at]
            stack.extend((left - n * copies, at + 1, chosen + (n,) * copies)
                         for copies in range(min(counts[n], left // n) + 1)
                         if sums[at + 1] >> left - n * copies & 1)


def dominated(filling: tuple, counts: dict[int, int], waste: int) -> bool:
    """Whether a piece outside ``filling`` could take the place of some inside
    that are no longer together: then that filling is at least as good."""
    one, several = 0, 0  # bit s: one piece, or several, add up to s
    for n in filling:
        several |= (one | several) << n
        one |= 1 << n
    return any(count > filling.count(n) and (
        several >> max(n - waste, 0) & (1 << min(n, waste) + 1) - 1
        or one >> max(n - waste, 0) & (1 << min(n, waste)) - 1) for n, count in counts.items())


def search(histogram: dict[int, int], capacity: int, target: int, nodes: int) -> list[tuple] | None:
    """A packing into ``target`` sequences, or None if ``nodes`` fillings show none.

    Branches are the fillings of the longest piece left, each used as often as
    possible first.  A branch ends when it has wasted more than ``target``
    allows or its rest needs too many sequences.  Passes leave the first choice
    once, twice, four times and so on, so early choices are revisited too.
    """
    def branches(counts: dict[int, int], spare: int):
        nonlocal nodes
        longest = max(counts)
        rest, again = counts | {longest: counts[longest] - 1}, []

        def used(filling: tuple, times: int, waste: int) -> tuple:
            took = Counter(filling)
            left = {n: c - times * took.get(n, 0) for n, c in counts.items()}
            return times, filling, {n: c for n, c in left.items() if c}, waste * times

        for others in fillings(capacity - longest, rest, spare):
            nodes -= 1
            waste = capacity - longest - sum(others)
            if nodes < 0:
                return
            if dominated(others, rest, waste):
                continue
            filling = (longest, *others)
            most = min(counts[n] // k for n, k in Counter(filling).items())
            most = min(most, spare // waste) if waste else most
            again.append((filling, most, waste))
            yield used(filling, most, waste)
        for filling, most, waste in again:
            for times in range(most - 1, 0, -1):
                nodes -= 1
                yield used(filling, times, waste)

    spare = target * capacity - sum(n * count for n, count in histogram.items())
    turns, cut = 0, True
    while cut and nodes > 0:
        cut, plan = False, []
        stack = [(branches(histogram, spare), spare, target, turns)]
        while stack and nodes > 0:
            options, spare_here, sequences, turns_left = stack[-1]
            option = next(options, None) if turns_left >= 0 else None
            if option is None:
                cut |= turns_left < 0
                stack.pop()
                del plan[len(stack) - 1 if stack else 0:]
                continue
            times, filling, rest, wasted = option
            stack[-1] = (options, spare_here, sequences, turns_left - 1)
            if not rest:
                return [*plan, (times, filling)]
            if least_sequences(rest, capacity) <= sequences - times:
                plan.append((times, filling))
                stack.append((branches(rest, spare_here - wasted), spare_here - wasted,
                              sequences - times, turns_left))
        turns = 2 * turns or 1
    return None


def plan_sequences(histogram: dict[int, int], capacity: int, nodes: int = 10_000) -> list[tuple]:
    """``(times, lengths)`` of every filling: together they use each piece once.

    Branch and bound over whole packings: the best-fit packing stands until the
    search finds one with fewer sequences.  It is the least possible if it meets
    the lower bound or if the search ends before it has tried ``nodes`` fillings.
    """
    histogram = {n: count for n, count in histogram.items() if count}
    if not histogram:
        return []
    plan = best_fit(histogram, capacity)
    low, high = least_sequences(histogram, capacity), sum(times for times, _ in plan)
    target = low
    while low < high:
        better = search(histogram, capacity, target, nodes)
        if better:
            plan, high = better, target
        else:
            low = target + 1
        target, nodes = (low + high) // 2, nodes // 2
    return plan


def pack(pieces: DataFrame, capacity: int, salts: int = 256) -> DataFrame:
    """Give every row of ``pieces`` (with a ``length`` up to ``capacity``) a
    ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are gapless from 0 and hold at most ``capacity`` tokens.  Other
    columns of ``pieces`` pass through.  Pieces of one length are numbered in
    ``salts`` groups, so a length that many pieces share is not one task's
    work.  Empty input gives no rows; equal pieces may swap places between runs.
    """
    salted = Window.partitionBy("length", "_salt").orderBy("_row")
    numbered = materialise(
        pieces.withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_salt", F.pmod(F.xxhash64("_row"), F.lit(salts)))
        .withColumn("_nth", F.row_number().over(salted) - 1).drop("_row"), "pieces")
    groups = numbered.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("_n")
    groups = groups.select("length", "_salt", before.alias("_before"))
    histogram = numbered.groupBy("length").agg(F.count("*").alias("n"))

    def planned(batches):  # one task, of at most ``capacity`` rows
        lengths = {n: count for batch in batches for n, count in zip(*(c.to_pylist() for c in batch.columns))}
        places, used, sequence = [], dict.fromkeys(lengths, 0), 0
        for times, filling in plan_sequences(lengths, capacity):
            offset = 0
            for length in filling:
                places.append((length, used[length], used[length] + times, sequence, offset))
                used[length] += times
                offset += length
            sequence += times
        if places:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*places)],
                                             ["length", "_from", "_to", "_sequence", "offset"])

    places = materialise(histogram.coalesce(1).mapInArrow(
        planned, "length long, _from long, _to long, _sequence long, offset long"), "places")
    # Both tables are bounded by the number of lengths, not by the corpus.
    rank = F.col("_before") + F.col("_nth")
    return (numbered.join(F.broadcast(groups), ["length", "_salt"])
            .withColumn("_rank", rank)
            .join(F.broadcast(places.withColumnRenamed("length", "_length")),
                  (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from"))
                  & (F.col("_rank") < F.col("_to")))
            .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_from"))
            .select(*pieces.columns, "sequence_id", "offset"))
