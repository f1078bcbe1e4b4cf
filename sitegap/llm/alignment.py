"""Aligning the tokens of two tokenizers over the same text.

Two tokens are linked when their bytes overlap.  The links of a text come from merging its two
lists of token ends: the token that ends first moves on, both do where both end.  All texts of a
batch are merged at once: one vector holds where each of them stands, every step moves them all,
and finished ones leave the vector.  Long texts are cut into stretches, which move on side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitegap.llm.text import Workspace, table
from sitegap.llm.tokens import BYTE_VOCABULARY, PIECE_VOCABULARY, ByteTokenizer, PieceTokenizer, vocabulary

#: Bytes of text that are merged together, and that one place in the vector goes through.
BATCH_BYTES, STRETCH = 4 << 20, 2048
#: Pairs whose counts all workers hold; the counts of all others are joined.
FREQUENT_PAIRS = 1_000_000


def merge_ends(a_ends: np.ndarray, b_ends: np.ndarray, text_ends: np.ndarray,
               stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts between two tokenisations of texts that lie one after the other.

    All ends are byte offsets, counted over all texts; both tokenisations end where a text does.
    Returns the links as positions of an A and a B token, and for each A and each B token whether
    a cut follows it.  A link belongs to the stretch in which the overlap of its tokens ends.
    """
    starts = np.r_[0, text_ends[:-1]]
    each = -(-(text_ends - starts) // stretch)
    nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    start = np.repeat(starts, each) + nth * stretch
    stop = np.minimum(start + stretch, np.repeat(text_ends, each))
    a, b = np.searchsorted(a_ends, start, "right"), np.searchsorted(b_ends, start, "right")
    a_links, b_links = [np.array([], np.int64)], [np.array([], np.int64)]
    a_cut, b_cut = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        going = np.minimum(a_end, b_end) <= stop
        if not going.all():
            a, b, stop, a_end, b_end = a[going], b[going], stop[going], a_end[going], b_end[going]
        a_links.append(a)
        b_links.append(b)
        both = a_end == b_end
        a_cut[a[both]] = b_cut[b[both]] = True
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        inside = np.minimum(a_end, b_end) < stop
        a, b, stop = a[inside], b[inside], stop[inside]
    return np.concatenate(a_links), np.concatenate(b_links), a_cut, b_cut


def _written_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray) -> np.ndarray:
    """All tokens in the order in which groups are written, A before B in each, as 4 * id + separator.

    Separators: 0 between tokens, 1 after the last A token of a group, 2 after the last B token."""
    a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
    a_through, b_through = np.flatnonzero(a_cut) + 1, np.flatnonzero(b_cut) + 1
    codes = np.zeros(len(a_ids) + len(b_ids), np.int64)
    codes[np.arange(len(a_ids)) + np.r_[0, b_through][a_group]] = a_ids * 4 + a_cut
    codes[np.arange(len(b_ids)) + a_through[b_group]] = b_ids * 4 + 2 * b_cut
    return codes


ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<int>")


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise ``doc_id`` and ``text`` twice and align the tokens.

    Adds to doc_id the numbers of tokens, groups and links; ``groups``, written as
    ``a1,a2|b1;a3|b2,b3``; and each linked id pair of the text (A id * 2^32 + B id) with how many
    links hold it.  Texts that are null or empty, or whose tokens don't give back their bytes (with
    a space before them), have no tokens.
    """
    files = vocabulary(BYTE_VOCABULARY, tokenizer_dir), vocabulary(PIECE_VOCABULARY, tokenizer_dir)
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(ALIGNED)])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = ByteTokenizer(files[0]), PieceTokenizer(files[1])
        a_lengths, b_lengths = (np.array(list(map(len, t.bytes)), np.int64) for t in (first, second))
        written = [f"{i // 4}{',|;,'[i % 4]}" for i in range(4 * max(first.size, second.size))]

        def merged(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
            a_tokens, b_tokens, sizes = [], [], []
            for text in texts:
                a, b, size = np.array([], np.uint32), np.array([], np.uint32), 0
                if text:
                    expected = f" {text}".encode()
                    a, b = first.encode(f" {text}"), second.encode(text)
                    if any(b"".join(map(t.bytes.__getitem__, x.tolist())) != expected for t, x in ((first, a), (second, b))):
                        a, b = a[:0], b[:0]
                    size = len(expected) if len(a) else 0
                a_tokens.append(a)
                b_tokens.append(b)
                sizes.append(size)
            n_a, n_b = np.array(list(map(len, a_tokens))), np.array(list(map(len, b_tokens)))
            a_ids, b_ids = np.concatenate(a_tokens).astype(np.int64), np.concatenate(b_tokens).astype(np.int64)
            text_ends = np.cumsum(sizes)
            a_links, b_links, a_cut, b_cut = merge_ends(np.cumsum(a_lengths[a_ids]), np.cumsum(b_lengths[b_ids]), text_ends)
            a_upto, b_upto = np.r_[0, np.cumsum(n_a)], np.r_[0, np.cumsum(n_b)]
            groups = np.diff(np.r_[0, np.cumsum(a_cut)][a_upto])
            codes = _written_groups(a_ids, b_ids, a_cut, b_cut)
            out = ["".join(map(written.__getitem__, codes[s:e].tolist()))[:-1]
                   for s, e in zip(a_upto[:-1] + b_upto[:-1], a_upto[1:] + b_upto[1:])]
            # The distinct pairs of each text: sort by text, then by pair.
            owner = np.repeat(np.arange(len(texts)), n_a)[a_links]
            pairs = (a_ids[a_links] << 32) + b_ids[b_links]
            order = np.lexsort((pairs, owner))
            owner, pairs = owner[order], pairs[order]
            new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (pairs[1:] != pairs[:-1])][:len(owner)])
            offsets = pa.array(np.searchsorted(owner[new], np.arange(len(texts) + 1)), pa.int32())
            return pa.RecordBatch.from_arrays(
                [ids, pa.array(n_a), pa.array(n_b), pa.array(groups), pa.array(np.bincount(owner, minlength=len(texts))),
                 pa.array(out, pa.string()), pa.ListArray.from_arrays(offsets, pa.array(pairs[new])),
                 pa.ListArray.from_arrays(offsets, pa.array(np.diff(np.r_[new, len(owner)]), pa.int32()))], schema.names)

        for batch in batches:
            held, size, start = [], 0, 0
            for row, text in enumerate(batch.column("text")):
                held.append(text.as_py())
                size += len(held[-1] or "")
                if size >= BATCH_BYTES or row == len(batch) - 1:
                    yield merged(batch.column("doc_id").slice(start, len(held)), held)
                    held, size, start = [], 0, row + 1

    return docs.select("doc_id", "text").mapInArrow(aligned, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all texts hold each pair: pair, n, and whether n is the highest of its B id."""
    pairs = (aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
             .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n")))
    b_id = F.col("pair").bitwiseAND(2**32 - 1)
    best = pairs.groupBy(b_id.alias("b")).agg(F.max("n").alias("most"))
    return pairs.join(best, b_id == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def link_strengths(aligned: DataFrame, work: Workspace, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Add n_best (links whose pair is the most frequent one of its B id) and count_sum (the counts
    of the pairs of all links) to the stored result of :func:`align_tokens`.

    Workers hold the counts of at most ``frequent`` pairs, the most frequent ones.  Most links have
    such a pair, so few are left to be joined with the other counts.
    """
    spark = aligned.sparkSession
    counts = work.store(pair_counts(aligned), "pair_counts")
    band, least, total = F.floor(F.log2("n") * 16), None, 0
    for row in sorted(counts.groupBy(band.alias("band")).count().collect(), reverse=True):
        total += row["count"]
        if total > frequent:
            break
        least = row["band"]
    held = counts.where(band >= least if least is not None else F.lit(False)).orderBy("pair").toArrow()
    known = spark.sparkContext.broadcast([held.column(c).to_numpy() for c in ("pair", "n", "best")])

    @F.arrow_udf("struct<n_best:bigint,count_sum:bigint,rare:array<struct<pair:bigint,times:int>>>")
    def strength(pairs: pa.Array, times: pa.Array) -> pa.Array:
        keys, n, best = known.value
        pair, held_times = pairs.flatten().to_numpy(), times.flatten().to_numpy()
        ends = np.cumsum(pairs.value_lengths().to_numpy())
        at = np.minimum(np.searchsorted(keys, pair), max(len(keys) - 1, 0))
        found = keys[at] == pair if len(keys) else np.zeros(len(pair), bool)

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(values)][np.r_[0, ends]])

        here = held_times[found].astype(np.int64)
        best_links, sums = np.zeros((2, len(pair)), np.int64)
        best_links[found], sums[found] = here * best[at[found]], here * n[at[found]]
        rare = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(per_text(~found))], pa.int32()), pa.StructArray.from_arrays(
            [pa.array(pair[~found]), pa.array(held_times[~found])], ["pair", "times"]))
        return pa.StructArray.from_arrays([pa.array(per_text(best_links)), pa.array(per_text(sums)), rare],
                                          ["n_best", "count_sum", "rare"])

    scored = work.store(aligned.withColumn("__s", strength(F.col("pairs"), F.col("times"))).drop("pairs", "times")
                        .withColumn("__row", F.monotonically_increasing_id()), "strengths")
    rare = (scored.select("__row", F.explode("__s.rare").alias("r")).select("__row", "r.*").join(counts, "pair")
            .groupBy("__row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("__best"),
                                  F.sum(F.col("times") * F.col("n")).alias("__sum")))
    return (scored.join(rare, "__row", "left")
            .withColumns({"n_best": F.col("__s.n_best") + F.coalesce("__best", F.lit(0)),
                          "count_sum": F.col("__s.count_sum") + F.coalesce("__sum", F.lit(0))})
            .drop("__row", "__s", "__best", "__sum"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document."""
    work = Workspace(spark, "alignment")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = work.store(align_tokens(table(spark, data_dir, "documents"))
                         .withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return link_strengths(aligned, work).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                                "groups_sha256")
