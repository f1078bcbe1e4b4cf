"""The text operators on small made-up rows, against brute force or an exact round trip."""

import hashlib
import random
import textwrap
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sitegap.llm import chat, decontamination, html_wrappers, language, language_model, mixing, quality, simhash, toxicity, warc
from sitegap.llm.text import Workspace, lower_words, plain_words

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [(1, None, None, None, None), (2, "", "en", "a", 0), (2, "", "en", "a", 0), (None, "One. " * 60, "en", None, 1),
       (3, "word " * 30000, None, "a", 1), (4, " \n\n ", "en", "b", 1), (5, "1234 %%%", "en", "b", 1)]


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)) + "."


def test_quality_counts_and_verdicts():
    rng = random.Random(1)
    good = "\n".join(sentence(rng, 15) for _ in range(8))
    report, clean = quality.judge(f"Home | News | Contact\n{good}\nAll rights reserved.")
    assert report["kept"] and clean == good and report["n_lost_lines"] == 2
    assert quality.judge(good)[1] == good
    report, _ = quality.judge("\n".join("Home | News | Contact" for _ in range(20)) + "\n" + sentence(rng, 30))
    assert not report["kept"] and report["n_dup_lines"] == 19
    words = "a b c d a b c x".split()
    windows = [tuple(words[i:i + 3]) for i in range(6)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    assert quality.repeated_words([w.encode() for w in words]) == len(inside) == 6


def test_broken_lines_are_judged_as_paragraphs():
    rng = random.Random(12)
    paragraphs = [" ".join(sentence(rng, 15).capitalize() for _ in range(6)) for _ in range(5)]
    for width in (60, 72, 100):
        for gap in ("\n", "\n\n"):
            text = gap.join(textwrap.fill(p, width) for p in paragraphs)
            report, clean = quality.judge(text)
            assert report["kept"] and clean == text
    titles = "\n".join(sentence(rng, 9)[:-1].capitalize() for _ in range(6))
    assert quality.judge(f"{text}\n\n{titles}")[0]["n_lost_lines"] == 6


def test_sources_meet_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, s, rng.randint(1, 400)) for i, s in enumerate(["a"] * 900 + ["b"] * 200 + ["c"] * 60 + [None] * 40)]
    docs = spark.createDataFrame([*rows, (9999, "b", 0)], "doc_id long, source string, size long").withColumn("target", F.lit("clash"))
    got = mixing.sample_to_targets(docs, Workspace(spark, "test")).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        size[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    level, weights = 0.0, dict(zip(["a", "b", "c", None], [1, 2, 3, 1]))
    while sum(min(3 * size[s], w * level) for s, w in weights.items()) < sum(size.values()):
        level += 1
    for s, w in weights.items():
        assert target[s] == pytest.approx(min(3 * size[s], w * level), abs=4)
        assert taken[s] == pytest.approx(target[s], abs=30)
    again = mixing.sample_to_targets(docs.repartition(7), Workspace(spark, "test")).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_documents_are_taken_as_often_as_their_inclusion_odds_say(spark):
    names, sizes, each = "abcdefghijkl", (40, 400), 600
    rows = [(i, s, sizes[i % 2]) for i in range(2 * each) for s in names]
    got = mixing.sample_to_targets(spark.createDataFrame(rows, "doc_id long, source string, size long"), Workspace(spark, "test")).collect()
    # Weights 1 and 3 leave half of a source's size to the sample; weight 2 takes each document once.
    low, high = 0.0, 10.0
    for _ in range(60):
        factor = (low + high) / 2
        chance = [factor * np.log1p(n) / (1 + factor * np.log1p(n)) for n in sizes]
        low, high = (factor, high) if sum(p * n for p, n in zip(chance, sizes)) < sum(sizes) / 2 else (low, factor)
    for size, p in zip(sizes, chance):
        taken = [r.copies - r.target // r.source_size for r in got if r["size"] == size and names.index(r.source) % 3 != 1]
        assert len(taken) == 8 * each and np.mean(taken) == pytest.approx(p, abs=0.03)
    assert chance[1] - chance[0] > 0.1


def test_long_documents_do_not_end_a_sample(spark):
    rng, names = random.Random(13), "abcdefghijkl"
    rows = [(i, s, rng.randint(200, 800) if i else 100_000) for i in range(300) for s in names]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.sample_to_targets(docs, Workspace(spark, "test"), weights=(1, 2)).collect()
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    # These sources give one whole copy, and the long document doesn't fit the rest.
    assert all(taken[s] == pytest.approx(target[s], abs=400) for s in names[1::2])


@pytest.mark.parametrize("crowd", [4096, 8])
def test_fingerprint_groups_equal_brute_force(spark, crowd):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(500):
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    root = list(range(len(prints)))
    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3 and root[i] != root[j]:
            old, new = max(root[i], root[j]), min(root[i], root[j])
            root = [new if r == old else r for r in root]
    signed = [(i, int(np.array(p, np.uint64).astype(np.int64))) for i, p in enumerate(prints)]
    work = Workspace(spark, "test")
    frame = work.store(spark.createDataFrame(signed, "doc_id long, fp long"), "prints")
    links = simhash.linked_fingerprints(frame.select("fp").distinct(), work, crowd=crowd)
    first = {p: min(i for i, q in signed if q == p) for _, p in signed}
    for a, b in ((r.a, r.b) for r in links.collect()):
        assert root[first[a]] == root[first[b]]
    if crowd == 4096:
        got = simhash.group_near_duplicates(frame, Workspace(spark, "test")).collect()
        assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root))


def test_fingerprint_bits():
    import xxhash
    text = "A b  C\nd é"
    shingles = [b"a b c", b"b c d", "c d é".encode()]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.text_fingerprint(text) == want
    assert simhash.text_fingerprint("a b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.text_fingerprint(" ") == simhash.text_fingerprint(None) == 0


def test_every_shared_window_is_found():
    def brute(doc, items):
        hit, names = set(), set()
        for name, text in items:
            item = plain_words(text)
            n = min(10, len(item))
            for i in range(len(item) - n + 1 if item else 0):
                for j in range(len(doc) - n + 1):
                    if doc[j:j + n] == item[i:i + n]:
                        hit.update(range(j, j + n))
                        names.add(name)
        return len(hit), names

    for seed in range(300):
        rng = random.Random(seed)
        letters = rng.choice(["a", "ab", "abcdefgh"])
        items = [(str(i), " ".join(rng.choices(letters, k=rng.choice([0, 1, 3, 9, 10, 11, 40])))) for i in range(3)]
        doc = plain_words(" ".join([*rng.choices(letters, k=30), *items[0][1].split()[rng.randint(0, 4):], "x", *rng.choices(letters, k=5)]))
        found = decontamination.BenchmarkIndex(items).spans(doc)
        merged = decontamination.merge_spans([f[:2] for f in found])
        assert (sum(e - s for s, e in merged), {f[2] for f in found}) == brute(doc, items)


def test_gradients_and_held_out_language():
    rng = random.Random(4)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    texts = [(lang, make(letters)) for lang, letters in (("x", "abcde"), ("y", "defgh"), ("z", "ghiéa")) for _ in range(60)]
    windows = np.concatenate([language.to_windows(t)[:2] for _, t in texts])
    truth = np.repeat(["xyz".index(lang) for lang, _ in texts], 2)
    tagger = language.ByteTagger(["x", "y", "z"], 3)
    tagger.w = {k: a.astype(float) for k, a in tagger.w.items()}
    few, own = windows[::60], truth[::60]
    loss = lambda: -np.log(tagger.tag(few)[:, own, np.arange(len(few))]).mean()
    grad = tagger.gradients(few, own)
    for name, at in (("u", (0, 1, 2)), ("u", (1, 2, 7)), ("x", (0, 97, 1)), ("v", (1, 1, 1))):
        value, ends = tagger.w[name][at], []
        for step in (1e-3, -1e-3):
            tagger.w[name][at] = value + step
            ends.append(loss())
        tagger.w[name][at] = value
        assert (ends[0] - ends[1]) / 2e-3 == pytest.approx(grad[name][at], abs=1e-5)
    trained = language.ByteTagger(["x", "y", "z"]).fit(windows, truth, updates=60)
    fresh = [("x", make("abcde")), ("y", make("defgh")), ("z", make("ghiéa"))] * 20
    assert np.mean([a == b for (a, _), (b, _) in zip(trained.languages([t for _, t in fresh]), fresh)]) > 0.95
    assert trained.languages([None, "", "12 %"]) == [("und", 0.0)] * 3


def test_unlabelled_texts_stay(spark):
    docs = spark.createDataFrame([(1, "Some text", None), (2, "é", None), (3, "12 %", None), (4, None, "en")], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in language.known_languages(docs).collect()) == [1, 2]


def test_segments_equal_brute_force():
    def best(gains, a, b):
        top = max(((sum(gains[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
        return [] if top[0] <= 0 else [*best(gains, a, top[2]), (top[2], top[3]), *best(gains, top[3], b)]

    for seed in range(200):
        rng = random.Random(seed)
        gains = [rng.choice([-3, -2, -1, 1.5, 2.25, 4]) + rng.random() / 100 for _ in range(rng.randint(0, 12))]
        assert [s[:2] for s in toxicity.segments(np.array(gains, float))] == best(gains, 0, len(gains))


def test_toxic_words_are_learnt(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 60) + (f" grukk{rng.choice('abc')} {sentence(rng, 5)}" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    finder = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    score = lambda text: finder.probability(finder.excess(*finder.passages(text)))
    # One of the three forms was never seen.
    assert all(score(f"{sentence(rng, 60)} grukka grukkd grukkb") >= 0.7 for _ in range(30))
    assert sum(score(sentence(rng, 60)) >= 0.7 for _ in range(50)) <= 2
    assert 0 <= score(None) == score("") < 0.7


def test_chat_round_trip_and_layouts():
    rng = random.Random(6)
    pieces = [*chat.CONTROLS, "\\", "[", "/", "INST]", " ", "x", "\n", "<", "é"]
    for _ in range(2000):
        turns = [(rng.choice(["user", "assistant", "system", "tool", ""]), "".join(rng.choices(pieces, k=rng.randint(0, 6)))) for _ in range(3)]
        text, loss = chat.format_turns(turns)
        assert list(chat.read_turns(text)) == turns
        assert [chat.unescape(text[a:b]) for a, b in loss] == [t for r, t in turns if r == "assistant"]
    want = [("user", "q"), ("assistant", "a")]
    # Made-up records in the known layouts.
    for record in ({"prompt": "q", "response": "a", "id": 7}, {"instruction": "q", "output": "a"},
                   {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
                   {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}):
        assert chat.read_record(record)[1] == want
    assert chat.read_record({"other": 1}) == chat.read_record([]) == chat.read_record(None) == (None, [])


def test_archives_round_trip(spark):
    pages = [(i, f"http://h/{i}\n", f"<p>é{i % 7}" * (i * 50)) for i in range(40)] + [(40, None, ""), (41, "u", "")]
    work = Workspace(spark, "test")
    frame = spark.createDataFrame([(i, u, h.encode()) for i, u, h in pages], "id long, url string, payload binary")
    records = warc.mark_revisits(frame, work).select(F.concat(F.lit("urn:page:"), "id").alias("record_id"), "url", "payload",
                                                     F.concat(F.lit("urn:page:"), "refers_to").alias("refers_to"))
    index = work.store(warc.index_archives(work.store(warc.write_archives(records, f"{work.root}/w", 2000), "paths")), "index")
    got = {r.record_id: r for r in warc.read_records(index).collect()}
    assert len(got) == 42 and all(r.intact for r in got.values())
    assert got["urn:page:40"].refers_to == "urn:page:41" and got["urn:page:0"].record_type == "revisit"
    assert all(bytes(got[f"urn:page:{i}"].payload).decode() == h for i, _, h in pages[1:40])
    some = warc.read_records(index.where("record_id = 'urn:page:9'")).collect()
    assert [r.record_id for r in some] == ["urn:page:9"]


def test_language_model_base_is_exact(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices("abcdefghij", k=rng.randint(0, 30)))) for i in range(80)] + [(80, None), (81, "New words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs.where("doc_id < 60"), Workspace(spark, "test")).collect()}
    counts = Counter(w for _, t in rows[:60] for w in [*lower_words(t), b"\n"])
    for i, text in rows:
        tokens = [*lower_words(text), b"\n"]
        base = sum(np.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in tokens)
        assert got[i].base_score == pytest.approx(base) and got[i].n_known == sum(w in counts for w in tokens)
        assert got[i].n_tokens == len(tokens) and got[i].score < 0


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_language_model_takes_odd_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("clash"))
    for training in (docs, docs.limit(0)):
        got = language_model.score_texts(docs, training, Workspace(spark, "test")).collect()
        assert sorted(r.n_tokens for r in got) == sorted(len(lower_words(r[1])) + 1 for r in rows)
        assert all(np.isfinite([r.score, r.base_score]).all() for r in got)


def test_count_levels_survive_the_filter(spark):
    rows = [(int(g), 1 << (i % 6)) for i, g in enumerate(np.random.default_rng(9).integers(-2**63, 2**63 - 1, 3000))]
    built = language_model.build_filter(spark.createDataFrame(rows, "gram long, n long"))
    found = built.levels(np.array([g for g, _ in rows]).view(np.uint64))
    wanted = np.array([n.bit_length() - 1 for _, n in rows])
    assert (found >= wanted).all() and (found > wanted).mean() < 0.05


def test_word_keys_tell_words_apart():
    rng = random.Random(21)
    texts = ["".join(rng.choices("aAbB é\t\n\0\x0b\x1f ", k=rng.randint(0, 300))) for _ in range(200)]
    texts += [None, "", "x" * 200 + " " + "x" * 264, " "]
    keys, starts = language_model.token_keys(pa.array([*texts, "after"]).slice(3, len(texts) - 3))
    by_word = {}
    for text, first, end in zip(texts[3:], starts, [*starts[1:], len(keys)]):
        tokens = [*lower_words(text), None]
        assert len(tokens) == end - first
        assert all(by_word.setdefault(t, k) == k for t, k in zip(tokens, keys[first:end]))
    assert len(set(by_word.values())) == len(by_word)


def test_filter_holds_all_counts_in_several_parts(spark):
    keys = np.random.default_rng(11).integers(-2**63, 2**63 - 1, 6000)
    built = language_model.build_filter(spark.createDataFrame([(int(g), 1 + i % 3) for i, g in enumerate(keys[:3000])], "gram long, n long"), 1 << 17)
    found = built.levels(keys.view(np.uint64))
    assert len(built.parts) == 2 and (found[:3000] >= np.array([0, 1, 1] * 1000)).all() and (found[3000:] == -1).mean() > 0.95
    assert (found[:3000] == np.array([0, 1, 1] * 1000)).mean() > 0.95


def test_page_text_without_furniture():
    page = ('<html><head><title>t</title></head><body><header>Site</header><div class="menu"><a>x</a></div><ul><li><a>One</a><li><a>Two</a></ul>'
            '<div id=content><h1>Head &amp; more</h1><p>First <i>part</i>\n on<p>Second<script>"</p>"</script></div>'
            '<div class="comments"><p>no</p></div><form>f</form><footer>end')
    assert html_wrappers.main_text(page) == "Head & more\nFirst part on\nSecond"
    pages = [html_wrappers.page_blocks(f"<div><p>Our terms</p></div><section><p>Text {i} {'long ' * i}</p></section>") for i in range(2, 8)]
    wrapper = html_wrappers.infer(pages)
    assert html_wrappers.main_text("<div><p>Our terms</p></div><section><p>New</p></section>", wrapper) == "New"
    assert html_wrappers.main_text(None) == html_wrappers.main_text("") == ""


def test_template_parts_inside_articles_go():
    page = lambda i: (f"<article><h1>Head {i}</h1><p class=x>Our terms</p><p>Text {i} {'long ' * (9 + i)}</p>"
                      f"<ul><li><a>More {i}</a><li><a>Other {i}</a></ul></article>")
    wrapper = html_wrappers.infer([html_wrappers.page_blocks(page(i)) for i in range(4)])
    assert html_wrappers.main_text(page(7), wrapper) == f"Head 7\nText 7 {'long ' * 16}".strip()
    assert "Other 7" in html_wrappers.main_text(page(7))


@pytest.mark.parametrize("around", ["div class='content-sidebar-wrap'", "div class=no-sidebar", "div class=widget", "form"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_containers_keep_the_text_they_hold(around, inner):
    page = (f"<body><{around}><div class=site-footer>About us</div><{inner}><p>{'The text. ' * 9}</p></{inner}>"
            f"<nav><a>{'Menu ' * 99}</a></nav></{around.split()[0]}></body>")
    assert html_wrappers.main_text(page) == ("The text. " * 9).strip()


def test_every_template_of_a_host_is_learnt_from_all_its_pages(spark):
    rng = random.Random(10)
    rows = []
    for i in range(90):
        text, kind = sentence(rng, 30), i % 5
        rows.append((i, "http://h/", f"<div class=t{kind}><p>Notice {kind}</p></div><div class=b{kind}><p>{text}</p></div>", text))
    copy = "<div><p>One text.</p><p>Copied often.</p></div>"
    rows += [(i, "http://copies/", copy, "One text.\nCopied often.") for i in range(90, 99)] + [(99, None, None, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, wanted string")
    got = html_wrappers.extract_main_text(pages, Workspace(spark, "test")).collect()
    assert len(got) == 100 and all(r.text == r.wanted for r in got)


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_all_stages_take_odd_and_empty_tables(spark, rows):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("clash"))
    folder = Workspace(spark, "test")
    folder.store(spark.createDataFrame([(1, None), (2, ""), (3, "a b")], "item_id long, text string"), "benchmark.parquet")
    for name, stage in pipeline.STAGES:
        kept = folder.store(stage(spark, docs, folder.root), name)
        assert kept.columns[:len(docs.columns)] == docs.columns and kept.count() <= len(rows)


def seconds(job, *args):
    start = time.process_time()
    job(*args)
    return time.process_time() - start


@pytest.mark.parametrize("job,part", [
    (lambda page: html_wrappers.page_blocks(page), "<a "), (lambda page: html_wrappers.page_blocks(page), "<!"),
    (lambda line: quality.is_boilerplate(line), "cookie-"),
    (lambda gains: toxicity.segments(np.resize([5.0, -1.0, -6.0], len(gains))), "abc"),
])
def test_long_texts_take_time_in_proportion(job, part):
    job(part * 1000)
    assert seconds(job, part * 80_000) < 16 * seconds(job, part * 20_000) + 0.5


def test_stray_quotes_cost_no_text():
    # Made up for the test: apostrophes in an unquoted value and in the texts around it.
    page = "<article><p>One</p><img alt=Chef's src=a.png><p>Two is here.</p><p>It's three.</p><p title=\"a > b\">Four</p></article>"
    assert html_wrappers.main_text(page) == "One\nTwo is here.\nIt's three.\nFour"


def test_numbers_in_other_forms_are_no_letters():
    tagger = language.ByteTagger(["en", "fr"])
    assert tagger.languages(["½ ² ①", "", None, "a"])[:3] == [("und", 0.0)] * 3 and tagger.languages(["a"])[0][0] != "und"


def test_conversation_digests_keep_roles_and_texts(spark):
    # Made-up turns: control strings, an unknown role, nulls, and the role names of other layouts.
    said = [("system", "Be [INST] brief"), ("human", "\\[/INST]"), ("assistant", "</s>é"), (None, None), ("assistant", "b\\"), ("bot", "x")]
    turns = spark.createDataFrame([(c, i, r, t) for c in (1, 2) for i, (r, t) in enumerate(said[:3 * c])],
                                  "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    for c in (1, 2):
        own = [(r or "", t or "") for r, t in said[:3 * c]]
        loss = "".join(t for r, t in own if r == "assistant")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{r}\n{t}\n" for r, t in own), loss)]
        assert (got[c].n_turns, got[c].turns_sha256, got[c].loss_chars, got[c].loss_sha256) == (len(own), digests[0], len(loss), digests[1])
