"""Language identification with a bidirectional gated recurrent network over bytes.

Texts are read as windows of bytes.  One recurrent layer reads each window forwards, another
backwards; together they give every byte a probability for each language, and a text's
probabilities are the mean over its letters.  The network is trained in numpy by
backpropagation through time, on windows of a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegap.llm.text import ASCII_LOWER, share_of_ids, table

UNKNOWN = "und"
STEPS, HIDDEN = 64, 8
#: The sample for training: about so many texts of each language, and windows of each text.
TEXTS_PER_LANGUAGE, WINDOWS_PER_TEXT = 1500, 6
UPDATES, BATCH, RATE = 400, 128, 0.02
#: Windows that are read at once: small enough for the processor's cache.
LANES = 1024

#: Bytes that can belong to a letter.
LETTER_BYTES = np.array([c > 127 or 97 <= c <= 122 for c in range(256)])


def to_windows(text: str, steps: int = STEPS) -> np.ndarray:
    """A text's bytes, A-Z in lower case, as rows of ``steps``; spaces fill the last row."""
    raw = text.encode().translate(ASCII_LOWER)
    return np.frombuffer(raw + b" " * (-len(raw) % steps), np.uint8).reshape(-1, steps)


class ByteTagger:
    """Two gated recurrent layers and a softmax.

    The weights carry a leading axis for the direction.  Gates use tanh(x / 2) / 2 + 1 / 2 for
    the logistic function, so that one call serves a whole step.
    """

    def __init__(self, labels: list[str], hidden: int = HIDDEN, seed: int = 7):
        rng, h = np.random.default_rng(seed), hidden
        self.labels, self.hidden = labels, h
        self.w = {
            "x": rng.normal(0, 0.3, (2, 256, 3 * h)), "u": rng.normal(0, 1 / np.sqrt(h), (2, h, 3 * h)),
            "v": rng.normal(0, 0.3, (2, h, len(labels))), "b": np.zeros(len(labels)),
        }
        self.w = {k: a.astype(np.float32) for k, a in self.w.items()}

    def read(self, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """States of both directions at each byte: (steps, 2, hidden, windows)."""
        h, n, steps = self.hidden, len(windows), windows.shape[1]
        states = np.zeros((steps + 1, 2, h, n), self.w["u"].dtype)
        halved = np.repeat(np.array([0.5, 1], states.dtype), [2 * h, h])
        x, u = ((self.w[k] * halved).transpose(0, 2, 1).copy() for k in "xu")
        columns = np.stack([windows.T, windows.T[::-1]], 1).astype(np.intp)
        seen = np.empty((2, 3 * h, n), states.dtype)
        for t in range(steps):
            for way in (0, 1):
                x[way].take(columns[t, way], 1, out=seen[way], mode="clip")
            back = np.matmul(u, states[t])
            gates = seen[:, :2 * h] + back[:, :2 * h]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset, old = gates[:, :h], gates[:, h:], back[:, 2 * h:]
            new = reset * old
            new += seen[:, 2 * h:]
            np.tanh(new, out=new)
            np.subtract(states[t], new, out=states[t + 1])
            states[t + 1] *= update
            states[t + 1] += new
            if keep is not None:
                keep[t] = (update, reset, new, old)
        return states

    def tag(self, windows: np.ndarray) -> np.ndarray:
        """The probability of each language at each byte: (steps, languages, windows)."""
        states, (forth, back) = self.read(windows)[1:], self.w["v"].transpose(0, 2, 1)
        scores = np.matmul(forth, states[:, 0])
        scores += np.matmul(back, states[::-1, 1])
        scores += self.w["b"][:, None]
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def gradients(self, windows: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all bytes, by backpropagation through time."""
        h, (n, steps), keep = self.hidden, windows.shape, {}
        states, w = self.read(windows, keep).transpose(0, 1, 3, 2), self.w
        scores = states[1:, 0] @ w["v"][0] + states[:0:-1, 1] @ w["v"][1] + w["b"]
        error = np.exp(scores - scores.max(-1, keepdims=True))
        error /= error.sum(-1, keepdims=True)
        error[:, np.arange(n), truth] -= 1
        error *= np.float32(1 / (n * steps))
        by_way = np.stack([error, error[::-1]], 1)  # (steps, 2, n, languages), as each direction reads
        grad = {"b": error.sum((0, 1)), "v": np.einsum("tdnh,tdnl->dhl", states[1:], by_way, optimize=True),
                "x": np.zeros_like(w["x"]), "u": np.zeros_like(w["u"])}
        down = np.zeros((2, n, h), np.float32)
        for t in range(steps - 1, -1, -1):
            update, reset, new, back = (a.transpose(0, 2, 1) for a in keep[t])
            before = states[t]
            down = down + np.matmul(by_way[t], w["v"].transpose(0, 2, 1))
            d_new = down * (1 - update) * (1 - new * new)
            d_update = down * (before - new) * update * (1 - update)
            d_reset = d_new * back * reset * (1 - reset)
            seen = np.concatenate([d_update, d_reset, d_new], -1)
            fed = np.concatenate([d_update, d_reset, d_new * reset], -1)
            grad["u"] += np.matmul(before.transpose(0, 2, 1), fed)
            for way, at in ((0, t), (1, steps - 1 - t)):
                one_hot = np.zeros((n, 256), np.float32)
                one_hot[np.arange(n), windows[:, at]] = 1
                grad["x"][way] += one_hot.T @ seen[way]
            down = down * update + np.matmul(fed, w["u"].transpose(0, 2, 1))
        return grad

    def fit(self, windows: np.ndarray, truth: np.ndarray, updates: int = UPDATES, seed: int = 7) -> ByteTagger:
        """Adam over random batches, with a falling rate; as many updates for any sample."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(a) for k, a in self.w.items()} for _ in range(2))
        for step in range(1, updates + 1):
            rows = rng.integers(0, len(windows), BATCH)
            grad = self.gradients(windows[rows], truth[rows])
            norm = np.sqrt(sum(float((g * g).sum()) for g in grad.values()))
            rate = RATE * (1 - step / (updates + 1))
            for k, g in grad.items():
                g /= max(1.0, norm)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                self.w[k] -= (rate * change).astype(self.w[k].dtype)
        return self

    def languages(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability."""
        sums, letters = np.zeros((len(texts), len(self.labels))), np.zeros(len(texts))
        queue, owners, size = [], [], 0

        def flush() -> None:
            nonlocal queue, owners, size
            windows, owner = np.concatenate(queue), np.repeat(*map(np.array, zip(*owners)))
            for part in range(0, len(windows), LANES):
                own = windows[part:part + LANES]
                known = LETTER_BYTES[own]
                pooled = np.einsum("tln,nt->nl", self.tag(own), known.astype(np.float32))
                np.add.at(sums, owner[part:part + LANES], pooled)
                np.add.at(letters, owner[part:part + LANES], known.sum(1))
            queue, owners, size = [], [], 0

        for i, text in enumerate(texts):
            if text and any(map(str.isalpha, text)):
                queue.append(to_windows(text))
                owners.append((i, len(queue[-1])))
                size += len(queue[-1])
                if size >= LANES * 8:
                    flush()
        if queue:
            flush()
        best = sums.argmax(1)
        return [(self.labels[b], min(1.0, float(row[b] / n))) if n else (UNKNOWN, 0.0)
                for b, row, n in zip(best, sums, letters)]


def training_windows(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> pd.DataFrame:
    """Windows from all over the texts of a stable sample, at most ``WINDOWS_PER_TEXT`` of each.

    The sample takes the texts with the smallest hashes: about ``per_language`` of each
    language, however many texts it has.
    """
    labelled = docs.where("lang is not null and text is not null")
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return pd.DataFrame({"lang": [], "window": []})
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, per_language / r["count"]))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) / float(1 << 30)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch.lang, batch.text):
                windows = to_windows(text)
                windows = windows[LETTER_BYTES[windows].mean(1) > 0.3]
                for i in np.unique(np.linspace(0, len(windows) - 1, WINDOWS_PER_TEXT).astype(int)) if len(windows) else ():
                    rows.append((lang, windows[i].tobytes()))
            yield pd.DataFrame(rows, columns=["lang", "window"])

    chosen = labelled.select("lang", "text", "doc_id").where(draw < F.element_at(share, F.col("lang")))
    return chosen.select("lang", "text").mapInPandas(cut, "lang string, window binary").toPandas().sort_values(["lang", "window"])


def train(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> ByteTagger | None:
    """A tagger for the languages in ``lang``; None when no row has both a text and a language."""
    sample = training_windows(docs, per_language)
    if sample.empty:
        return None
    labels, truth = np.unique(sample.lang.to_numpy(str), return_inverse=True)
    windows = np.frombuffer(b"".join(sample.window), np.uint8).reshape(-1, STEPS)
    return ByteTagger(labels.tolist()).fit(windows, truth)


def language(text: Column, tagger: ByteTagger | None) -> Column:
    """A struct of lang_pred and score.

    Texts that are null or have no letter, and all texts without a tagger, are ``und`` with
    score 0.  Equal texts get equal answers.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        found = tagger.languages(texts.to_pylist()) if tagger else [(UNKNOWN, 0.0)] * len(texts)
        names, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang_pred", "score"])

    return identify.asNondeterministic()(text)


def known_languages(docs: DataFrame, min_score: float = 0.3) -> DataFrame:
    """Keep texts in a recognisable language, and note it where ``lang`` is missing.

    If no text has a language to learn from, all texts with a letter stay.
    """
    tagger = train(docs)
    if tagger is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("__lang", language(F.col("text"), tagger))
    return (found.where((F.col("__lang.lang_pred") != UNKNOWN) & (F.col("__lang.score") >= min_score))
            .withColumn("lang", F.coalesce("lang", "__lang.lang_pred")).drop("__lang"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = share_of_ids("doc_id", 3) == 1
    tagger = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), tagger).alias("l")).select(
        "doc_id", "held_out", "l.*")
