"""Packing tokenised documents into training sequences of a fixed length.

Which lengths to put together is a bin packing problem whose size depends on the sequence length
only: the histogram of piece lengths.  Its configuration linear program has one variable for each
way to fill a sequence (a pattern) and one constraint for each length.  Multiplicative weights
solve it: lengths that patterns have covered so far lose value, and a knapsack over the values
finds the next patterns.  The solution is rounded to whole sequences; what it leaves over goes
where it fits best.  Pieces then take the places of their length in a fixed order, in parallel.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitegap.llm.text import Workspace, table
from sitegap.llm.tokens import BYTE_VOCABULARY, ByteTokenizer, vocabulary

CAPACITY = 2048
#: The id after every document.
END_ID = 0
#: Pieces shorter than this share of a sequence stay out of the linear program and fill gaps.
SMALL = 1 / 64
#: A round covers at most this share of a length, and uses patterns worth this much of the best one.
STEP, NEAR_BEST, ROUNDS = 0.1, 0.95, 100


PIECES = "piece int, start long, length long, ids binary, part int, nth long"


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise ``doc_id`` and ``text``: one row per piece of at most ``capacity`` tokens.

    Every document ends with one more token, so null and empty texts have one piece of one token.
    Longer documents are cut so that only their first piece is short.  ``ids`` are little-endian
    unsigned 32-bit numbers.  ``part`` and ``nth`` number the pieces of equal length, as
    :func:`pack` needs them; store the result first, so that the numbers stay.
    """
    content = vocabulary(BYTE_VOCABULARY, tokenizer_dir)
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(PIECES)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = ByteTokenizer(content, specials=True), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            owners, pieces, starts, lengths, ids, nths = [], [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                tokens = np.append(tokenizer.encode(text.as_py() or ""), END_ID).astype("<u4")
                bounds = [0, *range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    owners.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    ids.append(tokens[start:end].tobytes())
                    nths.append(seen[end - start])
                    seen[end - start] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owners, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([part] * len(owners), pa.int32()), pa.array(nths, pa.int64())], schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _best_fillings(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The knapsack for every capacity: the best total value, and a length to take for it.

    ``values`` holds the value of each length.  A capacity that gains nothing over the next
    smaller one has 0 to take."""
    best, take = np.zeros(len(values)), np.zeros(len(values), np.int64)
    for room in range(1, len(values)):
        total = values[1:room + 1] + best[room - 1::-1]
        length = int(total.argmax())
        best[room] = max(best[room - 1], total[length])
        take[room] = length + 1 if total[length] > best[room - 1] else 0
    return best, take


def fractional_patterns(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows of lengths, filled up with 0) and how often to use each, not in whole numbers.

    ``counts`` has the number of pieces of each length from 0 to the capacity."""
    capacity = len(counts) - 1
    lengths, smallest = np.arange(capacity + 1), max(1, int(capacity * SMALL))
    counts = np.where(lengths >= smallest, counts, 0)
    label = np.random.default_rng(0).integers(0, 2**63, capacity + 1, dtype=np.uint64) * (lengths > 0)
    covered, found, amounts = np.zeros(capacity + 1), [], []
    for _ in range(ROUNDS):
        wanted = (counts > 0) & (covered < 1 - 1e-9)
        if not wanted.any():
            break
        values = np.where(wanted, lengths * np.exp((NEAR_BEST - 1) / STEP * covered), 0.0)
        best, take = _best_fillings(values)
        # For each length, the best pattern that has it; those near the best of all are used.
        first = np.flatnonzero(wanted)
        first = first[values[first] + best[capacity - first] >= NEAR_BEST * best[capacity]]
        filled = np.maximum.accumulate(np.where(take > 0, lengths, 0))
        patterns, room, at = np.zeros((len(first), capacity // smallest), np.int32), filled[capacity - first], 1
        patterns[:, 0] = first
        while room.any():
            patterns[:, at] = take[room]
            room, at = filled[room - patterns[:, at]], at + 1
        patterns = patterns[np.unique(label[patterns].sum(1), return_index=True)[1]]
        copies = (patterns[:, :at, None] == patterns[:, None, :at]).sum(2)
        patterns = patterns[((copies <= counts[patterns[:, :at]]) | (patterns[:, :at] == 0)).all(1)]
        if not len(patterns):
            break
        used = np.bincount(patterns.ravel(), minlength=capacity + 1)
        share = np.minimum(STEP, 1 - covered) * counts / np.maximum(used, 1)
        amount = np.where(patterns > 0, share[patterns], np.inf).min(1)
        covered += np.bincount(patterns.ravel(), np.repeat(amount, patterns.shape[1]), capacity + 1) / np.maximum(counts, 1)
        found.append(patterns)
        amounts.append(amount)
    if not found:
        return np.zeros((0, 1), np.int32), np.zeros(0)
    patterns, amounts = np.concatenate(found), np.concatenate(amounts)
    _, first, same = np.unique(label[patterns].sum(1), return_index=True, return_inverse=True)
    return patterns[first], np.bincount(same, amounts)


def _fit_best(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Best-fit decreasing for whole groups of equal pieces: patterns and how often to use each.

    Sequences with equal contents are one group, so the work depends on the number of lengths."""
    capacity = len(counts) - 1
    groups: dict[int, list[tuple[list[int], int]]] = {}  # by the room that is left
    rooms: list[int] = []

    def add(room: int, content: list[int], times: int) -> None:
        if room not in groups:
            bisect.insort(rooms, room)
        groups.setdefault(room, []).append((content, times))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect.bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            content, times = groups[room].pop() if at < len(rooms) else ([], left)
            if at < len(rooms) and not groups[room]:
                del groups[room], rooms[at]
            # Fill as many of the group's sequences as the pieces fill up, or one with the rest.
            each = min(room // length, left)
            full = min(times, left // each)
            add(room - each * length, content + [length] * each, full)
            if content and times > full:
                add(room, content, times - full)
            left -= each * full
    return [group for same_room in groups.values() for group in same_room]


def packing_plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences follow each, for all pieces counted."""
    capacity = len(counts) - 1
    left, plan = counts.copy(), [([capacity], int(counts[capacity]))]
    left[capacity] = 0
    patterns, amounts = fractional_patterns(left)
    # The fullest first; a running sum turns the amounts into whole numbers with the same total.
    order = np.lexsort((-amounts, capacity - patterns.sum(1)))
    times = np.diff(np.floor(np.cumsum(amounts[order]) + 1e-9), prepend=0).astype(np.int64)
    for pattern, n in zip(patterns[order][times > 0], times[times > 0]):
        lengths, each = np.unique(pattern[pattern > 0], return_counts=True)
        n = int(min(n, (left[lengths] // each).min()))
        left[lengths] -= n * each
        plan.append((pattern[pattern > 0].tolist(), n))
    return [(pattern, n) for pattern, n in plan + _fit_best(left) if n]


def _places(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """The places for each length, in runs: length, first rank, first sequence and offset of each run."""
    rows, sequence = [], 0
    for pattern, n in plan:
        offset = 0
        for length in pattern:
            rows.append((length, n, sequence, offset))
            offset += length
        sequence += n
    length, n, sequence, offset = np.array(rows or np.zeros((0, 4)), np.int64)[np.argsort([r[0] for r in rows], kind="stable")].T
    before = np.cumsum(n) - n
    return length, before - before[np.searchsorted(length, length)], sequence, offset


def pack(pieces: DataFrame, work: Workspace, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to stored pieces with length, part and nth (which are dropped).

    Columns of these two names are replaced.  The driver gets one number for each length; the
    places that it hands out are bounded by ROUNDS and ``capacity``, whatever the number of pieces.
    """
    counts = work.store(pieces.groupBy("length", "part").agg((F.max("nth") + 1).alias("n")), "counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    places = pieces.sparkSession.sparkContext.broadcast(_places(packing_plan(histogram)))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, ranks, sequences, offsets = places.value
        length, rank = length.to_numpy(), rank.to_numpy()
        run = np.searchsorted((lengths << 48) + ranks, (length << 48) + rank, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[run] + rank - ranks[run]), pa.array(offsets[run])],
                                          ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__first"))
    return (pieces.drop("sequence_id", "offset").join(first, ["length", "part"])
            .withColumn("__place", place(F.col("length"), F.col("__first") + F.col("nth")))
            .withColumns({"sequence_id": F.col("__place.sequence_id"), "offset": F.col("__place.offset")})
            .drop("part", "nth", "__first", "__place"))


def training_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence of packed pieces: sequence_id and its token ids, at most ``capacity``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.concat_ws("", F.transform(pieces, lambda p: F.hex(p["ids"]))).alias("ids")) \
        .withColumn("ids", F.unhex("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in the training sequences, with a checksum of its ids."""
    work = Workspace(spark, "packing")
    pieces = work.store(token_pieces(table(spark, data_dir, "documents")), "pieces")
    summed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(summed, work).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
