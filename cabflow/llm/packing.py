"""Packing documents of any length into as few fixed-size training sequences as possible.

Lengths are whole numbers up to the sequence size, so the number of pieces of each length says
all that a plan needs, however many pieces there are. The plan is made in two steps:

1. Long pieces, sorted by length, are cut into groups of equal numbers, and each length counts
   as the longest of its group. That leaves few sizes, for which well-filled configurations are
   searched. Then the actual pieces take their places, longest first.
2. Short pieces go, longest first, to the sequence whose free space fits them best.

The plan is a small table: which pieces of a length (by their rank) go to which sequences, and
where in them. Spark ranks the pieces and joins them to it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.staging import stored
from cabflow.llm.tokens import encoder, in_slices

_PLACE_SCHEMA = "length int, first_rank long, end_rank long, first_sequence long, offset int"


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: every whole text as token ids (little-endian
    unsigned 32-bit), ended by ``end_id``, in pieces of at most ``capacity`` ids.

    Longer documents are cut so that every piece but the first is full. A null or empty text is
    the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        end = np.array([end_id], "<u4").tobytes()
        for batch in in_slices(batches):
            rows, pieces = [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = encode(text) + end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [row] * (len(edges) - 1)
                pieces += [(i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows)), *map(pa.array, zip(*pieces))],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(cut, "doc_id long, piece long, start long, length long, ids binary") \
        .withColumn("piece", F.col("piece").cast("int"))


class _Bins:
    """Runs of sequences with equal contents, by free space."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = 0
        self.free: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.places: list[tuple[int, int, int, int, int]] = []
        self.ranks: dict[int, int] = defaultdict(int)

    def open(self, n: int) -> tuple[int, int]:
        first, self.count = self.count, self.count + n
        return first, n

    def put(self, length: int, first: int, n: int, offset: int) -> None:
        """The next ``n`` pieces of a length go to the ``n`` sequences from ``first`` on."""
        rank = self.ranks[length]
        self.places.append((length, rank, rank + n, first, offset))
        self.ranks[length] = rank + n

    def fill(self, length: int, n: int, run: tuple[int, int], free: int) -> int:
        """Put as many of ``n`` pieces as fit into a run of sequences; return how many did."""
        first, size = run
        each = free // length
        full, over = min(size, n // each), 0
        if full < size and n > full * each:
            over = n - full * each
        for i in range(each):
            if full:
                self.put(length, first, full, self.capacity - free + i * length)
        for i in range(over):
            self.put(length, first + full, 1, self.capacity - free + i * length)
        for left, start, many in ((free - each * length, first, full),
                                  (free - over * length, first + full, int(over > 0)),
                                  (free, first + full + int(over > 0), size - full - int(over > 0))):
            if many and left:
                self.free[left].append((start, many))
        return full * each + over


def _rounded_groups(counts: dict[int, int], groups: int) -> list[list[int]]:
    """Lengths, longest first, in at most ``groups`` runs with about equal numbers of pieces."""
    share, found, n = sum(counts.values()) / groups, [[]], 0
    for length in sorted(counts, reverse=True):
        if found[-1] and n >= share * len(found):
            found.append([])
        found[-1].append(length)
        n += counts[length]
    return found


def _best_fill(sizes: list[int], left: list[int], space: int) -> list[int]:
    """The groups whose sizes, with repeats, best fill ``space``: a subset-sum search over the
    sizes still to be placed."""
    reached = {0: ()}
    for i, size in enumerate(sizes):
        if size > space or not left[i]:
            continue
        for total, chosen in list(reached.items()):
            for times in range(1, min(left[i], (space - total) // size) + 1):
                if total + times * size not in reached:
                    reached[total + times * size] = chosen + (i,) * times
        if space in reached:
            break
    return list(reached[max(reached)])


def packing_plan(counts: dict[int, int], capacity: int = 2048, groups: int = 256,
                 short: tuple[float, ...] = (0.1, 0.3, 0.5)) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length: rows of length, first and end rank,
    first sequence and offset.

    Pieces up to a share of the capacity count as short; of the shares in ``short``, the one
    that needs the fewest sequences is taken. The number of rows depends on the capacity and
    the number of groups, not on the number of pieces.
    """
    plans = [_plan(counts, capacity, groups, share) for share in short]
    return min(plans, key=lambda bins: bins.count).places


def _plan(counts: dict[int, int], capacity: int, groups: int, short: float) -> _Bins:
    bins = _Bins(capacity)
    long = {n: c for n, c in counts.items() if n > short * capacity and c}
    runs = _rounded_groups(long, groups) if long else []
    sizes = [run[0] for run in runs]
    left = [sum(long[n] for n in run) for run in runs]
    queue = [[[n, long[n]] for n in run] for run in runs]
    for i in range(len(runs)):
        while left[i]:
            left[i] -= 1
            chosen = [i, *_best_fill(sizes[i:], left[i:], capacity - sizes[i])]
            chosen = [i] + [i + j for j in chosen[1:]]
            left[i] += 1
            times = min(left[j] // chosen.count(j) for j in set(chosen))
            for j in chosen:
                left[j] -= times
            _substitute(bins, queue, chosen, times)
    for length in sorted((n for n, c in counts.items() if c and n not in long), reverse=True):
        n = counts[length]
        while n:
            fitting = [free for free, runs_ in bins.free.items() if free >= length and runs_]
            if fitting:
                free = min(fitting)
                n -= bins.fill(length, n, bins.free[free].pop(), free)
            else:
                n -= bins.fill(length, n, bins.open(-(-n // (capacity // length))), capacity)
    return bins


def _substitute(bins: _Bins, queue: list[list[list[int]]], chosen: list[int], times: int) -> None:
    """Fill ``times`` sequences of one configuration with actual pieces, longest first, in runs
    of sequences that get the same lengths."""
    slots = []
    for j in chosen:
        need, taken = times, []
        while need:
            length, there = queue[j][0]
            n = min(need, there)
            taken.append([length, n])
            need -= n
            queue[j][0][1] -= n
            if not queue[j][0][1]:
                queue[j].pop(0)
        slots.append(taken)
    while slots[0]:
        n = min(taken[0][1] for taken in slots)
        first, _ = bins.open(n)
        offset = 0
        for taken in slots:
            bins.put(taken[0][0], first, n, offset)
            offset += taken[0][0]
            taken[0][1] -= n
            if not taken[0][1]:
                taken.pop(0)
        if offset < bins.capacity:
            bins.free[bins.capacity - offset].append((first, n))


def pack(pieces: DataFrame, capacity: int = 2048, groups: int = 256,
         rows_per_slice: int = 2000) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and the ``offset`` of each piece in it, so that every
    sequence is filled from 0 without gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; all its
    columns come back. It is read three times, so pass a stored table. Lengths shared by many
    pieces are ranked in slices of about ``rows_per_slice`` rows, dealt by a hash of the row's
    key, so no length is sorted in one task.
    """
    spark = pieces.sparkSession
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    if any(not 1 <= n <= capacity for n in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    places = F.broadcast(spark.createDataFrame(packing_plan(counts, capacity, groups), _PLACE_SCHEMA))
    # At most one entry for each length up to the capacity.
    slices = F.broadcast(spark.createDataFrame(
        [(n, -(-c // rows_per_slice)) for n, c in counts.items()], "length long, slices long"))
    sliced = pieces.join(slices, "length").withColumn(
        "_slice", F.pmod(F.xxhash64("doc_id", "piece"), "slices")).drop("slices")
    before = F.coalesce(F.sum("count").over(Window.partitionBy("length").orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    bases = sliced.groupBy("length", "_slice").count().select("length", "_slice", before.alias("_base"))
    order = Window.partitionBy("length", "_slice").orderBy("doc_id", "piece")
    ranked = sliced.withColumn("_rank", F.row_number().over(order) - 1) \
        .join(bases, ["length", "_slice"]).withColumn("_rank", F.col("_rank") + F.col("_base"))
    at = (ranked["length"] == places["length"]) & (F.col("_rank") >= F.col("first_rank")) \
        & (F.col("_rank") < F.col("end_rank"))
    return ranked.join(places, at).select(
        *[ranked[c] for c in pieces.columns],
        (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"),
        F.col("offset").cast("long").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Encode, cut and pack whole documents: one row per piece, with its ids, sequence and
    offset. Repeated rows are packed again; an empty table gives an empty result."""
    pieces = document_pieces(docs, tokenizer, end_id, capacity)
    return pack(stored(pieces, "pieces"), capacity)
