"""Periodic runs of words: stretches in which the same words repeat over and over.

A run is found as a maximal pair: two places from which on the same words follow, while the words before
them differ, and those after the shared part too. If the places are closer to each other than a third
of the shared part, both copies overlap or touch and form one run; the pair's ends are the run's ends. The pairs come out of a
bottom-up walk over the tree of intervals of equal longest common prefixes.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.exchange import same_as_before
from vitrina.llm.words import Text, mix, text_slices, windows

TIMES = 4
LEAST = 6
_SHARED = LEAST - 1  # words that both places of every run's pair have in common, at least
_RUNS = "array<struct<start: long, length: long, period: long>>"


def repeating_stretches(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the stretches of words that may hold runs; all others hold none.

    Within a run, every ``_SHARED`` words recur in the text, so a run lies in one stretch of such places,
    and its period is at least the smallest distance at which they recur there.
    """
    runs, owner = windows(words, _SHARED), np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(owner[:len(runs)] == owner[_SHARED - 1:_SHARED - 1 + len(runs)])
    key = mix(runs[at] + mix(owner[at].astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    again = np.flatnonzero(same_as_before(key[order]))
    here, earlier = at[order[again]], at[order[again - 1]]
    gap = np.zeros(len(words) + 1, np.int64)
    gap[here] = here - earlier
    gap[earlier] = np.where(gap[earlier] > 0, np.minimum(gap[earlier], here - earlier), here - earlier)
    edges = np.flatnonzero(np.diff(gap > 0, prepend=False))
    begin, end = edges[::2], edges[1::2]
    if not len(begin):
        return begin, end
    nearest = np.minimum.reduceat(gap, edges)[::2]
    end = end + _SHARED - 1
    kept = end - begin >= np.maximum(TIMES * nearest, LEAST)
    return begin[kept], end[kept]


def suffix_order(words: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order in which suffixes with equal beginnings stand together, and each suffix's rank.

    ``left``: how many words each suffix has. Sorts by one word, then two, four and so on.
    """
    rank, width, size = np.unique(words, return_inverse=True)[1].astype(np.int64), 1, len(words) + 1
    while True:
        longer = np.flatnonzero(left > width)
        key = rank * size
        key[longer] += rank[longer + width] + 1
        order = np.argsort(key)
        place = np.cumsum(~same_as_before(key[order])) - 1
        rank[order] = place
        if place[-1] == len(words) - 1:
            return order, rank
        width *= 2


def shared_prefixes(words: list[int], left: list[int], order: list[int], rank: list[int]) -> list[int]:
    """How many words each suffix in order has in common with the one before it."""
    shared, n = [0] * len(words), 0
    for i, place in enumerate(rank):
        if not place:
            n = 0
            continue
        j = order[place - 1]
        most = min(left[i], left[j])
        while n < most and words[i + n] == words[j + n]:
            n += 1
        shared[place] = n
        n = max(n - 1, 0)
    return shared


def maximal_pairs(order: list[int], shared: list[int], before: list[int]) -> list[tuple[int, int, int]]:
    """``(start, distance, shared words)`` of maximal pairs that are runs.

    Walks the intervals of suffixes with a common prefix from the longest prefix to the shortest. Every
    interval lists its places in text order, each in the class of the word ``before`` it. When two parts of an interval
    are joined, each place of the smaller part pairs with its neighbours of other classes in the
    larger one. Neighbours suffice: a place between both would have the same words at a smaller distance.
    """
    found, open_intervals = [], []

    def join(some: list[int], others: list[int], depth: int) -> list[int]:
        if len(some) < len(others):
            some, others = others, some
        for place in others:
            at = bisect_left(some, place)
            for near in some[max(at - 1, 0):at + 1]:
                distance = abs(near - place)
                if before[near] != before[place] and depth + distance >= max(LEAST, TIMES * distance):
                    found.append((min(near, place), distance, depth))
        if len(others) == 1:
            insort(some, others[0])
        else:
            some += others
            some.sort()
        return some

    for place, depth in zip(order, [*shared[1:], 0], strict=True):
        members = [place]
        while open_intervals and open_intervals[-1][0] >= depth:
            there, others = open_intervals.pop()
            members = join(others, members, there)
        if depth >= _SHARED:
            open_intervals.append((depth, members))
    return found


def word_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Runs of many texts as rows of start, length and period, in order; ``first`` has the texts' cuts in ``words``."""
    begin, end = repeating_stretches(words, first)
    if not len(begin):
        return np.zeros((0, 3), np.int64)
    size = end - begin
    cuts = np.cumsum(size) - size
    at = np.arange(size.sum()) + np.repeat(begin - cuts, size)
    left = np.repeat(end, size) - at
    # Words of different stretches differ, and so do the words before their starts.
    own = np.unique(mix(words[at] + mix(np.repeat(begin, size).astype(np.uint64))), return_inverse=True)[1]
    before = np.concatenate([[0], own[:-1]])
    before[cuts] = -1
    order, rank = suffix_order(own, left)
    order = order.tolist()
    pairs = maximal_pairs(order, shared_prefixes(own.tolist(), left.tolist(), order, rank.tolist()), before.tolist())
    start, period, shared = np.array(pairs, np.int64).reshape(-1, 3).T
    runs = np.stack([at[start], shared + period, period], 1)
    runs = runs[np.lexsort(runs.T[::-1])]
    # A run also shows at multiples of its period; the smallest comes first.
    return runs[~same_as_before(runs[:, 0], runs[:, 1])]


def _without(text: Text, dropped: np.ndarray) -> pa.Array:
    """The texts' other words, joined by one space."""
    kept = np.flatnonzero(~dropped)
    row = np.searchsorted(text.first, kept, side="right") - 1
    edges = np.zeros(len(text.data) + 1, np.int8)
    edges[text.begin[kept]] += 1
    edges[text.end[kept]] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    data = text.data.copy()
    gaps = text.begin[kept[1:][row[1:] == row[:-1]]] - 1
    data[gaps], inside[gaps] = 0x20, True
    offsets = np.concatenate([[0], np.cumsum(inside)])[text.offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])]).cast(pa.string())


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        text = Text(batch.column("text"))
        start, length, period = word_runs(text.words(), text.first).T
        row = np.searchsorted(text.first, start, side="right") - 1
        edges = np.zeros(len(text.begin) + 1, np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, start + length, -1)
        runs = pa.StructArray.from_arrays([pa.array(start - text.first[row]), pa.array(length), pa.array(period)], ["start", "length", "period"])
        cuts = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(cuts, runs), _without(text, np.cumsum(edges[:-1]) > 0)],
                                         names=["doc_id", "runs", "text"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Find every run of words that repeats four times or more, and the texts without the repeats.

    Words are separated by ASCII white space and compared as they are. A run has a smallest period (words
    that far apart are equal), is at least six words and four periods long, and no neighbouring word continues it. Returns, per input row,
    ``doc_id``, ``runs`` (``start`` in words from 0, ``length`` and ``period``, by start, then length) and ``text``: the
    words, joined by one space, that no run contains after its first period. NULL and empty texts have no runs and an
    empty text. Other columns are ignored.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_find, f"doc_id long, runs {_RUNS}, text string")


def run_digests(found: DataFrame) -> DataFrame:
    """One line per row of ``periodic_runs``: the number of runs, the longest one, and digests of all runs and of the text.

    ``exponent_milli`` is how often the longest run repeats its period, in thousandths; ties go to the smallest start, then period.
    """
    top = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    in_order = F.array_sort("runs", lambda a, b: F.when(a.start != b.start, F.signum(a.start - b.start)).otherwise(F.signum(a.period - b.period)).cast("int"))
    lines = F.transform(in_order, lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"), F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
