"""Main text of web pages through wrappers inferred for each host.

Pages of one host come from few templates.  All pages of a template are aligned by the paths of
their blocks: a text that most of them have at the same path belongs to the template, and so does
a list of links at a path where most have one.  These are the wrapper's furniture; the differing
texts are its slots, and the slots inside the article are a page's text.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegap.llm.text import Workspace, table

#: Furniture stands on at least so many different pages.
MIN_PAGES = 3
#: Comments, elements without text, tags and text.  A quote opens a value only after "=", and a tag
#: that nothing closes goes on to the end of the page, so no part of it is read twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|iframe|object|select|button|title)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|$)|([^<]+|<)", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text, and the words that name such parts in class, id or role.
ASIDE_TAGS = set("head nav footer aside form menu dialog".split())
ASIDE_NAMES = set("ad ads adv advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                  "disclaimer footer masthead menu modal nav navbar navigation newsletter notice popup promo promoted "
                  "promotion related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside those in a name, as in "site-footer"; "has-sidebar" names something else.
NAME_FILLERS = set("area bar block bottom box button buttons container form inner items left links list main outer page post posts "
                   "primary right secondary section site top wrap wrapper".split())
ARTICLE = {"article", "main"}
#: Elements of running text, which differ between pages of one template.
PROSE = set("address blockquote dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary table tbody td tfoot th thead tr ul".split())
#: Elements that a new one of their kind closes, as authors leave out the end tags.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"},
                "dd": {"dt", "dd"}, "option": {"option"}}


def page_blocks(page: str | None) -> list[tuple[str, str, bool, bool]]:
    """The page's texts as (path, text, in a link, set aside), one for each block.

    The path names the open block elements with their classes.  A block is set aside if one of
    its elements is a menu, footer or the like by its tag or name, unless that element holds an
    article or, on a page without one, most of the text outside links.  Unclosed elements end
    with the element around them.
    """
    blocks, parts, links = [], [], 0
    # Each open element: tag, its label for the path, and its number if it may set its text aside.
    stack: list[tuple[str, str, int]] = []
    held, around_articles, has_article = [0], set(), False  # characters outside links: of the page, then by number

    def end_block() -> None:
        nonlocal parts, links
        text = " ".join("".join(parts).split())
        if text:
            path = "/".join(label for tag, label, _ in stack if tag not in INLINE)
            link, asides = links * 2 > len(text), {aside for *_, aside in stack if aside}
            blocks.append((path, text, link, asides))
            for i in () if link else {0, *asides}:
                held[i] += len(text)
        parts, links = [], 0

    for found in TOKEN.finditer(page or ""):
        raw, closing, tag, attributes, text = found.groups()
        if text is not None:
            parts.append(html.unescape(text))
            links += len(parts[-1]) if any(t == "a" for t, *_ in stack) else 0
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE and tag != "br":
            end_block()
        elif tag == "br":
            parts.append(" ")
        if closing:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None and (tag not in INLINE or all(t in INLINE for t, *_ in stack[at:])):
                del stack[at:]
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            # Inline elements that were left open don't reach into the next block.
            while stack and (stack[-1][0] in INLINE or stack[-1][0] in SELF_CLOSING.get(tag, ())):
                stack.pop()
        names = [n for m in NAMES.findall(attributes) for n in " ".join(m).lower().split()]
        in_article = any(t in ARTICLE for t, *_ in stack)
        if tag in ARTICLE:
            has_article = True
            around_articles.update(aside for *_, aside in stack)
        aside = tag in ASIDE_TAGS or tag == "header" and not in_article or tag not in ARTICLE | {"body", "html"} and any(map(names_aside, names))
        if aside:
            held.append(0)
        stack.append((tag, ".".join([tag, *names]), len(held) - 1 if aside else 0))
    end_block()
    kept = around_articles if has_article else {i for i, n in enumerate(held) if 2 * n > held[0]}
    return [(path, text, link, bool(asides - kept)) for path, text, link, asides in blocks]


def names_aside(name: str) -> bool:
    """Whether a whole class, id or role names a part that holds no article text."""
    words = set(re.findall(r"[a-z]+", name))
    return bool(words & ASIDE_NAMES) and words <= ASIDE_NAMES | NAME_FILLERS


def link_lists(blocks: list[tuple[str, str, bool, bool]]) -> set[str]:
    """Paths of the link lists: neighbouring equal runs of up to three paths, all of them links."""
    lists, i, paths = set(), 0, [b[0] for b in blocks]
    while i < len(blocks):
        best = (1, 1)
        for size in (1, 2, 3):
            times = 1
            while paths[i + times * size:i + (times + 1) * size] == paths[i:i + size]:
                times += 1
            if times > 1 and size * times > best[0] * best[1]:
                best = (size, times)
        end = i + best[0] * best[1]
        if best[1] > 1 and all(b[2] for b in blocks[i:end]):
            lists.update(paths[i:end])
        i = end
    return lists


def article_of(path: str) -> str:
    """The path down to its outermost article or main element; empty without one."""
    labels = path.split("/")
    at = next((i for i, label in enumerate(labels) if label.partition(".")[0] in ARTICLE), None)
    return "" if at is None else "/".join(labels[:at + 1])


def key_of(*parts: str) -> int:
    """A signed 64-bit key, never 0."""
    return (xxhash.xxh64_intdigest("\t".join(parts)) - 2**63) or 1


def read_page(blocks: list[tuple[str, str, bool, bool]]) -> tuple[int, list[tuple[str, int, int]], dict[int, int]]:
    """The page's template, its lines, and what it shows of its wrapper.

    A template is the set of containers that the texts stand in.  A line is a text of the article,
    or of the whole page without one, with the key of its text at its path and, for a link, the key
    of a link list there.  Link lists outside an article are no lines.  The last part has the keys
    of all lines with their lengths, those of the link lists with 0, and at 0 the length of all.
    """
    own = [b for b in blocks if not b[3]]
    own = [b for b in own if article_of(b[0])] or own
    lists, template = link_lists(own), set()
    for path in {b[0] for b in own}:
        labels = path.split("/")
        while labels and labels[-1].partition(".")[0] in PROSE:
            labels.pop()
        template.add("/".join(labels))
    lines = [(text, key_of(path, text), key_of(path) if link else 0) for path, text, link, _ in own
             if not link or path not in lists or article_of(path)]
    shown = {key: len(text) for text, key, _ in lines} | {key_of(path): 0 for path in lists}
    return key_of(*sorted(template)), lines, shown | {0: sum(len(text) for text, *_ in lines)}


def infer(pages: list[list[tuple[str, str, bool, bool]]]) -> set[int]:
    """The furniture of pages of one template; :func:`host_wrappers` does the same for tables."""
    different = {frozenset(shown): shown for *_, shown in map(read_page, pages)}.values()
    counts = Counter(key for shown in different for key in shown)
    most = {key for key, n in counts.items() if key and n >= MIN_PAGES and 2 * n > len(different)}
    length = {key: n for shown in different for key, n in shown.items()}
    told = 2 * sum(length[key] for key in most) * len(different) < sum(shown[0] for shown in different)
    return {key for key in most if told or not length[key]}


def main_text(page: str | None, furniture: set[int] = frozenset()) -> str:
    """The lines of a page that are not furniture, in page order."""
    return "\n".join(text for text, key, links in read_page(page_blocks(page))[1] if key not in furniture and links not in furniture)


def host_wrappers(pages: DataFrame, work: Workspace) -> DataFrame:
    """The furniture of each host's templates, from all of ``pages`` (host, html).

    Template 0 is the host as a whole, for templates of few pages.  Keys that stand on most pages
    of a template are few, as their texts fit on a page or two.
    """

    @F.arrow_udf("struct<template:bigint,copy:bigint,keys:array<bigint>,chars:array<bigint>>")
    def shown(htmls: pa.Array) -> pa.Array:
        rows = []
        for page in htmls:
            template, _, found = read_page(page_blocks(page.as_py()))
            keys = sorted(found)
            rows.append((template, key_of(*map(str, keys)), keys, [found[k] for k in keys]))
        templates, copies, keys, chars = zip(*rows) if rows else ((), (), (), ())
        longs = pa.list_(pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array(templates, pa.int64()), pa.array(copies, pa.int64()), pa.array(keys, longs), pa.array(chars, longs)],
            names=["template", "copy", "keys", "chars"])

    different = (pages.where("html is not null").select("host", shown.asNondeterministic()("html").alias("s"))
                 .groupBy("host", "s.template", "s.copy").agg(F.first(F.arrays_zip("s.keys", "s.chars")).alias("shown")))
    counts = work.store(
        different.select("host", F.explode(F.array("template", F.lit(0).cast("long"))).alias("template"), "shown")
        .select("host", "template", F.inline("shown").alias("key", "chars"))
        .groupBy("host", "template", "key").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
        .where(F.col("n") >= MIN_PAGES), "counts")
    whole = counts.where("key = 0").select("host", "template", F.col("n").alias("pages"), F.col("chars").alias("all_chars"))
    told = 2 * F.sum(F.col("chars") / F.col("n")) * F.first("pages") < F.first("all_chars")
    return (counts.where("key != 0").join(whole, ["host", "template"]).where("2 * n > pages").groupBy("host", "template")
            .agg(F.when(told, F.collect_list("key"))
                 .otherwise(F.collect_list(F.when(F.col("chars") == 0, F.col("key")))).alias("furniture")))


def extract_main_text(pages: DataFrame, work: Workspace) -> DataFrame:
    """Add ``text`` to pages with url and html; null pages are empty.

    Pages without a readable host count as one host.  A column ``text`` is replaced.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^\w[\w+.-]*://([^/?#:]+)", 1), F.lit("")))
    pages = pages.drop("text").withColumn("__host", host)
    wrappers = work.store(host_wrappers(pages.select(F.col("__host").alias("host"), "html"), work), "wrappers")

    @F.arrow_udf("struct<template:bigint,lines:array<struct<text:string,key:bigint,links:bigint>>>")
    def read(htmls: pa.Array) -> pa.Array:
        templates, texts, keys, links, ends = [], [], [], [], [0]
        for page in htmls:
            template, lines, _ = read_page(page_blocks(page.as_py()))
            templates.append(template)
            for text, key, link in lines:
                texts.append(text)
                keys.append(key)
                links.append(link)
            ends.append(len(texts))
        lines = pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(keys, pa.int64()), pa.array(links, pa.int64())],
                                           names=["text", "key", "links"])
        return pa.StructArray.from_arrays([pa.array(templates, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines)],
                                          names=["template", "lines"])

    own = wrappers.where("template != 0").withColumnsRenamed({"host": "__host", "template": "__template", "furniture": "__own"})
    shared = wrappers.where("template = 0").select(F.col("host").alias("__host"), F.col("furniture").alias("__shared"))
    none = F.array().cast("array<bigint>")
    furniture = F.concat(F.coalesce("__own", none), F.coalesce("__shared", none))
    kept = F.filter("__page.lines", lambda x: ~F.array_contains(F.col("__furniture"), x["key"])
                    & ~F.array_contains(F.col("__furniture"), x["links"]))
    return (pages.withColumn("__page", read.asNondeterministic()("html")).withColumn("__template", F.col("__page.template"))
            .join(own, ["__host", "__template"], "left").join(shared, "__host", "left")
            .withColumn("__furniture", furniture).withColumn("text", F.array_join(F.transform(kept, lambda x: x["text"]), "\n"))
            .drop("__host", "__template", "__page", "__own", "__shared", "__furniture"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, Workspace(spark, "page-texts")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
