"""Packing, token alignment and the prefix tree against plain versions on small rows."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sitegap.llm.alignment import align_tokens, link_strengths, merge_ends
from sitegap.llm.packing import END_ID, pack, packing_plan, token_pieces, training_sequences
from sitegap.llm.prefix_trie import DoubleArrayTrie, prefix_tree
from sitegap.llm.text import Workspace
from sitegap.llm.tokens import BYTE_VOCABULARY, PIECE_VOCABULARY, ByteTokenizer, PieceTokenizer, vocabulary

# Made up for the tests: control names, odd white space, a long text, repeated rows, nulls.
TEXTS = ["", None, "One two.", "One two.", "<|endoftext|> x </s>", " \n\t ", "naïve 🙂 ▁ text", "▁", "é́\x00\x85", "word " * 3000,
         "a" * 5000, "The cat sat on the mat; the cat slept."]


def documents(spark, texts=TEXTS):
    rows = [(i if i != 3 else 2, text, "clash", 5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, pairs int")


def test_tokenizer_agrees_with_the_public_library():
    content = vocabulary(BYTE_VOCABULARY)
    for specials in (True, False):
        own, other = ByteTokenizer(content, specials), Tokenizer.from_str(content.decode())
        other.encode_special_tokens = not specials
        for text in [*filter(None, TEXTS), " " * 2_000_000]:
            assert own.encode(text).tolist() == other.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("lengths", [[], [64], [1] * 100, [33] * 7 + [31] * 7, [40, 40, 40, 24, 24, 20, 4, 64, 64]])
def test_packing_plan_places_every_piece(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=65)
    plan, placed = packing_plan(counts), Counter()
    for pattern, times in plan:
        assert sum(pattern) <= 64
        placed.update({length: n * times for length, n in Counter(pattern).items()})
    assert placed == Counter(lengths)
    assert sum(times for _, times in plan) == -(-sum(lengths) // 64)


def test_linear_program_packs_better_than_best_fit():
    """Thirds and halves that best-fit decreasing pairs wrongly: 10 of 26+26+48 fill their sequences."""
    counts = np.zeros(101, np.int64)
    counts[[26, 48]] = 2000, 1000
    assert sum(times for _, times in packing_plan(counts)) == 1000


def test_packed_pieces_give_back_the_documents(spark):
    docs, capacity = documents(spark), 64
    pieces = Workspace(spark, "test").store(token_pieces(docs.repartition(3), capacity), "pieces")
    packed = pack(pieces, Workspace(spark, "test"), capacity).toPandas()
    tokenizer, texts = ByteTokenizer(vocabulary(BYTE_VOCABULARY), True), defaultdict(list)
    for i, text in enumerate(TEXTS):
        texts[i if i != 3 else 2].append([*tokenizer.encode(text or "").tolist(), END_ID])
    for doc_id, rows in packed.groupby("doc_id"):
        assert Counter(rows.piece) == {i: len(texts[doc_id]) for i in range(-(-len(texts[doc_id][0]) // capacity))}
        whole = b"".join(rows.drop_duplicates("piece").sort_values("piece").ids)
        assert np.frombuffer(whole, "<u4").tolist() == texts[doc_id][0]
        assert (rows[rows.piece > 0].length == capacity).all()
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum().tolist()[:-1]] and rows.length.sum() <= capacity
    sequences = training_sequences(spark.createDataFrame(packed)).toPandas()
    assert sequences.ids.map(len).sum() == 4 * packed.length.sum() and sequences.ids.map(len).max() <= 4 * capacity


def plain_alignment(text, a_tokenizer, b_tokenizer):
    expected = f" {text}".encode()
    a, b = a_tokenizer.encode(f" {text}").tolist(), b_tokenizer.encode(text).tolist()
    spans = []
    for ids, names in ((a, a_tokenizer.bytes), (b, b_tokenizer.bytes)):
        ends = np.cumsum([len(names[i]) for i in ids])
        spans.append([(e - len(names[i]), e, i) for e, i in zip(ends, ids)])
        if b"".join(names[i] for i in ids) != expected:
            return [], ""
    links = [(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if s < f and t < e]
    cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = [[[str(i) for _, e, i in side if low < e <= high] for side in spans] for low, high in zip([0, *cuts], cuts)]
    return links, ";".join("|".join(map(",".join, group)) for group in groups)


@pytest.mark.parametrize("frequent", [1_000_000, 3, 0])
def test_alignment_equals_comparing_all_pairs_of_tokens(spark, frequent):
    texts = [t if t is None or len(t) < 5001 else t[:500] for t in TEXTS]
    work = Workspace(spark, "test")
    got = link_strengths(work.store(align_tokens(documents(spark, texts)), "aligned"), work, frequent).collect()
    tokenizers = ByteTokenizer(vocabulary(BYTE_VOCABULARY)), PieceTokenizer(vocabulary(PIECE_VOCABULARY))
    plain = [plain_alignment(t, *tokenizers) if t else ([], "") for t in texts]
    counts = Counter(link for links, _ in plain for link in links)
    most = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    expected = [(len(links), groups, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
                for links, groups in plain]
    assert Counter((r.n_links, r.groups, r.n_best, r.count_sum) for r in got) == Counter(expected)
    assert sum(r.n_links > 0 for r in got) >= 7


def test_stretches_do_not_change_links():
    rng = np.random.default_rng(3)
    texts = np.cumsum([40, 1, 300, 7])
    a, b = (np.union1d(rng.choice(np.arange(1, texts[-1]), 120, False), texts) for _ in range(2))
    whole = merge_ends(a, b, texts, 10**6)
    for stretch in (1, 5, 64):
        cut = merge_ends(a, b, texts, stretch)
        assert set(zip(*cut[:2])) == set(zip(*whole[:2])) and len(cut[0]) == len(whole[0])
        assert (cut[2] == whole[2]).all() and (cut[3] == whole[3]).all()


def plain_tree(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    leaves, saved = Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].add(node)
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)).encode()).hexdigest())
                  for n, m in members.items())


@pytest.mark.parametrize("shard_paths", [1, 4, 1000])
def test_prefix_tree_equals_listing_every_beginning(spark, shard_paths):
    # Made-up turns: few different ones, so that beginnings are shared, some conversations equal, one very long.
    rng = np.random.default_rng(5)
    conversations = {i: tuple(("user", "äbc"[:k]) for k in rng.integers(0, 4, rng.integers(0, 5))) for i in range(60)}
    conversations |= {100 + i: (("user", "same"), ("assistant", "same")) for i in range(30)} | {7: (("", ""),) * 300}
    rows = [(c, i if i else None, role or None, text or None, 1) for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 0, "user", "lost", 1)], "conv_id long, turn long, role string, text string, n int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_tree(turns, Workspace(spark, "test"), ids, shard_paths)
    assert sorted(map(tuple, got.collect())) == plain_tree(conversations)


def test_double_array_leads_only_along_its_paths():
    rng = np.random.default_rng(2)
    paths = sorted({tuple(rng.integers(0, 40, rng.integers(1, 5)).tolist()) for _ in range(2000)})
    lengths = np.array(list(map(len, paths)))
    trie = DoubleArrayTrie(np.concatenate(paths), np.cumsum(lengths) - lengths, lengths)
    nodes, known = {(): 0}, {path[:i] for path in paths for i in range(len(path) + 1)}
    for node in sorted(known, key=len):
        found = trie.child(np.full(40, nodes[node]), np.arange(40))
        assert [c for c in range(40) if found[c] >= 0] == sorted(n[-1] for n in known if n and n[:-1] == node)
        nodes |= {(*node, c): int(found[c]) for c in range(40) if found[c] >= 0}
    assert len(set(nodes.values())) == len(known)


def test_empty_tables(spark):
    docs, work = documents(spark, []), Workspace(spark, "test")
    pieces = work.store(token_pieces(docs), "pieces")
    assert pack(pieces, work).count() == 0 and training_sequences(pack(pieces, Workspace(spark, "test"))).count() == 0
    assert link_strengths(work.store(align_tokens(docs), "aligned"), work).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree(turns, work).count() == 0
