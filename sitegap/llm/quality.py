"""Line-first cleaning: judge every line, drop the failing ones, then judge what is left.

A page's menus, share bars, licence notes and symbol noise come as whole lines, so most bad
text can go without losing the document around it.  Only a document that loses too large a
share of its words is rejected.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegap.llm.text import table, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A document is rejected when more than this share of its words stood in removed lines.
MAX_LOST_SHARE = 0.4
#: Boilerplate and missing punctuation count in lines of at most so many words.
SHORT_LINE = 20
#: Text that is broken into lines has lines of at least so many characters.
MIN_WIDTH = 40

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
ENDS = tuple(".!?…:;。！？؟।") + ("...",)
CLOSERS = "\"'”’»)]}*_ \t\r"
SEPARATORS = {b"|", b">", b"/", b"\xc2\xbb", b"\xe2\x80\xba", b"\xe2\x80\xa2", b"\xc2\xb7"}
BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|released under the|privacy policy|terms of (use|service)"
    r"|enable javascript|skip to content|subscribe to|share (this|on)|read more|click here|back to top",
    re.IGNORECASE,
)
#: Boilerplate, too, if the second follows the first anywhere in the line.
BOILERPLATE_PAIRS = [tuple(re.compile(part, re.IGNORECASE) for part in pair) for pair in (
    (r"cookies?\b", r"\b(accept|consent|use)"), (r"(accept|use)\b", r"\bcookies?"), (r"(sign|log) ?in\b", r"\b(to|or)\b"))]

REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, n_lost_lines long, n_lost_words long, lost_share double")


def joined_lines(lines: list[str]) -> list[tuple[int, int]]:
    """Start and end of each run of lines that are one broken paragraph; other lines stand alone.

    A line is full if the next line's first word would have made it longer than its neighbours.
    Full lines run on if one of the lines after them starts without a capital, unlike in lists.
    """
    runs, start, small = [], 0, False
    for i, line in enumerate(lines):
        after = lines[i + 1].split(None, 1) if i + 1 < len(lines) else None
        if after and len(line) >= MIN_WIDTH and len(line) + 1 + len(after[0]) > max(map(len, lines[max(start, i - 1):i + 2])):
            small |= not after[0][0].isupper()
            continue
        runs += [(start, i + 1)] if small else [(k, k + 1) for k in range(start, i + 1)]
        start, small = i + 1, False
    return runs


def is_boilerplate(line: str) -> bool:
    first = ((pair[0].search(line), pair[1]) for pair in BOILERPLATE_PAIRS)
    return bool(BOILERPLATE.search(line)) or any(found and second.search(line, found.end()) for found, second in first)


def line_fault(line: str, tokens: list[bytes], paragraph: tuple[int, str] | None = None) -> str | None:
    """The rule that a line with words breaks: navigation, punctuation or boilerplate.

    ``paragraph`` has the number of words and the last line of the paragraph that the line is part of.
    """
    n = len(tokens)
    if sum(t in SEPARATORS for t in tokens) * 5 >= n and n >= 3:
        return "navigation"
    raw = b" ".join(tokens)
    noisy = len(raw) - len(raw.translate(None, SYMBOLS))
    shouted = raw.count(b"! ") + raw.count(b"? ")
    if noisy * 2 > n or (n >= 4 and shouted * 2 > n):
        return "punctuation"
    n, last = paragraph or (n, line)
    if n <= SHORT_LINE:
        if is_boilerplate(line):
            return "boilerplate"
        if not last.rstrip(CLOSERS).endswith(ENDS):
            return "punctuation"
    return None


def repeated_words(tokens: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, first occurrences included."""
    windows = list(zip(tokens, tokens[1:], tokens[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, total, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def judge(text: str) -> tuple[dict, str]:
    """The report of one text, and the text without its failing lines."""
    raw, tokens = text.encode(), words(text)
    seen, kept, dup, lost_lines, lost = set(), [], 0, 0, 0
    lines = text.split("\n")
    for start, end in joined_lines(lines):
        split = [words(line) for line in lines[start:end]]
        paragraph = sum(map(len, split)), lines[end - 1]
        for line, own in zip(lines[start:end], split):
            if own:
                dup += line in seen
                seen.add(line)
                if line_fault(line, own, paragraph):
                    lost_lines, lost = lost_lines + 1, lost + len(own)
                    continue
            kept.append(line)
    n, repeated = len(tokens), repeated_words(tokens)
    base_failed = n < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * n
    share = lost / n if n else 0.0
    return {
        "n_words": n, "word_chars": len(text) - (len(raw) - len(raw.translate(None, WHITE_SPACE))),
        "n_symbols": len(raw) - len(raw.translate(None, SYMBOLS)), "n_dup_lines": dup,
        "n_repeat_words": repeated, "base_failed": base_failed,
        "kept": not base_failed and share <= MAX_LOST_SHARE,
        "n_lost_lines": lost_lines, "n_lost_words": lost, "lost_share": share,
    }, "\n".join(kept) if lost_lines else text


def quality_report(text: Column, with_text: bool = False) -> Column:
    """A struct of counts and the verdict for each text; ``with_text`` adds ``clean_text``.

    Null and empty texts have no words, so they fail the base rules.  Identical texts get
    identical reports.  Lines without a word are kept as they are.
    """
    returns = REPORT + (", clean_text string" if with_text else "")

    @F.arrow_udf(f"struct<{returns.replace(' ', ':').replace(',:', ',')}>")
    def report(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            row, clean = judge(value.as_py() or "")
            rows.append(row | {"clean_text": clean} if with_text else row)
        names = [c.split()[0] for c in returns.split(", ")]
        types = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(), "string": pa.string()}
        kinds = [types[c.split()[1]] for c in returns.split(", ")]
        return pa.StructArray.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in zip(names, kinds)], names=names)

    return report.asNondeterministic()(text)  # planned once, however often its fields are used


def clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, without their failing lines; other columns stay as they are."""
    judged = docs.withColumn("__quality", quality_report(F.col(text), with_text=True))
    return (judged.where("__quality.kept").withColumn(text, F.col("__quality.clean_text"))
            .drop("__quality"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether it is fit to train on."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", quality_report(F.col("text")).alias("q")).select("doc_id", "q.*")
