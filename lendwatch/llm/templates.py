"""Main text of web pages by equivalence-class template deduction.

Pages of a host come from one template. Elements (told apart by their path of
block elements, classes and ids) that occur equally often on each of the host's
pages form an equivalence class. Valid classes, those found on most pages, nest
into the host's template; every text belongs to the slot of the innermost
template element around it. A slot is judged by what all pages put into it:
text that reads the same everywhere is a notice, text that is mostly links is a
menu. Names add to this: elements named as header, footer, sidebar, advert, form
or comments never count, and on a page with text in an element named as article
that text goes before text outside it, unless there is hardly any.

Occurrence vectors are compared by sums of hashes over pages, and all counts
aggregate per (host, path) inside each batch before the shuffle, so a host may
have any number of pages. Only template elements, which most pages of the host
hold, are ever gathered per host.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.llm.common import fresh_name, table
from lendwatch.llm.urls import host_of
from lendwatch.session import cut

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*|[^>]*)>"
    r"|<[!?][^>]*>"
    r"|<[/!?a-zA-Z][^>]*\Z",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
SIDE_TAGS = frozenset("aside button dialog footer form head menu nav".split())
#: Words in an element's class, id or role that mark it as no part of the article.
SIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus foot footer "
    "form header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion related replies "
    "reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
MAIN_TAGS = frozenset(("article", "main"))
MAIN_NAMES = frozenset("article body content entry main post story text".split())
#: Headings of any level, as paths name them: numbers in names become one sign.
HEADING = "h#"
#: Pages on which a text must read the same to be a notice.
NOTICE_PAGES = 5
#: Text outside the article goes first only where it is this many times longer.
HARDLY_ANY = 4


def blocks(page: str | None) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """(path, text, characters in links) of each run of text between block elements, and of each element's start (no text)."""
    path: list[str] = []
    inline: list[str] = []
    parts: list[str] = []
    linked = at = 0

    def block():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        return tuple(path), text, linked

    page = page or ""
    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            parts.append(page[at : mark.start()])
            if "a" in inline:
                linked += mark.start() - at
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif mark["end"]:
                if tag in inline:
                    inline.remove(tag)
            elif tag not in VOID:
                inline.append(tag)
            continue
        if parts:
            yield block()
        linked = 0
        if mark["end"]:
            names = [p.split(".")[0] for p in path]
            if tag in names:
                del path[len(names) - 1 - names[::-1].index(tag) :]
                inline.clear()
        elif tag not in VOID:
            if path and tag in ("p", "li", "tr", "td", "th", "dt", "dd") and path[-1].split(".")[0] == tag:
                path.pop()
            if path and path[-1] == "p":
                path.pop()
            names = " ".join(sorted({n for found in NAMES.findall(mark["rest"]) for n in "".join(found).lower().replace("/", "|").split()}))
            path.append(re.sub(r"\d+", "#", f"{tag}.{names}" if names else tag))
            yield tuple(path), "", 0
    if at < len(page):
        parts.append(page[at:])
    if parts:
        yield block()


def named(element: str, tags: frozenset[str], names: frozenset[str]) -> bool:
    tag, _, own = element.partition(".")
    return tag in tags or bool(own) and not names.isdisjoint(re.split(r"[\s_-]+", own))


def _path_counts(host_pages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch: how often and on which pages each host has each path, and what text it holds there."""
    for batch in host_pages:
        found = defaultdict(lambda: [0, 0, 0, 0, 0, None, None])
        for host, page in zip(batch["host"], batch["html"], strict=True):
            starts, texts, links = Counter(), defaultdict(list), Counter()
            for path, text, linked in blocks(page):
                if text:
                    texts[path].append(text)
                    links[path] += linked
                else:
                    starts[path] += 1
            page_key = xxhash.xxh64_intdigest(page or "")
            for path in starts.keys() | texts.keys():
                row, text = found[host, "/".join(path)], " ".join(texts[path])
                mark = xxhash.xxh64_intdigest(text) >> 1
                row[0] += 1
                row[1] += starts[path]
                row[2] += xxhash.xxh64_intdigest(f"{page_key} {starts[path]}") >> 24
                row[3] += len(text)
                row[4] += min(len(text), links[path])
                row[5] = mark if row[5] is None else min(row[5], mark)
                row[6] = mark if row[6] is None else max(row[6], mark)
        yield pd.DataFrame([(*k, *v) for k, v in found.items()], columns=["host", "path", "pages", "starts", "vector", "chars", "linked", "low", "high"])


def in_article(path: Sequence[str]) -> bool:
    return any(named(p, MAIN_TAGS, MAIN_NAMES) and not named(p, SIDE_TAGS, SIDE_NAMES) for p in path if not p.startswith("body"))


def beside_article(path: Sequence[str]) -> bool:
    return any(named(p, SIDE_TAGS, SIDE_NAMES) for p in path) or any(p.split(".")[0] == "header" for p in path) and not in_article(path)


def judged_slots(slots: pd.DataFrame) -> pd.DataFrame:
    """One row for a host: its slots, and those of them that hold notices or menus, each as lines.

    A text that repeats is a notice only if other text of its kind (inside or
    outside the article) differs between pages; else the pages are copies.
    """
    rows = [(tuple(r.slot.split("/")), r) for r in slots.itertuples() if r.chars]
    judged = [(in_article(path), path, r) for path, r in rows if not beside_article(path)]
    varied = {inner for inner, _, r in judged if not r.same}
    out = [
        r.slot
        for inner, path, r in judged
        if r.same and inner in varied and not (inner and path[-1].split(".")[0] == HEADING) or not inner and 2 * r.linked > r.chars
    ]
    return pd.DataFrame({"host": [slots["host"].iloc[0]], "slots": ["\n".join(slots["slot"])], "dull": ["\n".join(out)]})


def main_text_of(page: str | None, slots: set[str], dull: set[str], seen: dict[tuple[str, ...], int]) -> str:
    """The page's text in slots that are not dull. ``seen`` keeps the place of each path: 0 out, 1 plain, 2 article."""

    def place(path: tuple[str, ...]) -> int:
        if beside_article(path):
            return 0
        depth = next((d for d in range(len(path), 0, -1) if "/".join(path[:d]) in slots), 0)
        inner = in_article(path)
        if "/".join(path[:depth]) in dull and (not inner or in_article(path[:depth])):
            return 0
        return 1 + inner

    found: tuple[list[str], list[str], list[str]] = ([], [], [])
    for path, text, _ in blocks(page):
        if text:
            if path not in seen:
                seen[path] = place(path)
            found[seen[path]].append(text)
    plain, article = " ".join(found[1]), " ".join(found[2])
    return article if article and HARDLY_ANY * len(article) >= len(plain) else plain


def host_slots(paths: DataFrame) -> DataFrame:
    """(host, slots, dull) from the counts of each host's paths."""
    sizes = paths.groupBy("host").agg(F.max("pages").alias("host_pages"))
    alike = Window.partitionBy("host", "pages", "starts", "vector")
    common = paths.join(sizes, "host").where("2 * pages >= host_pages").withColumn("members", F.count(F.lit(1)).over(alike))
    templates = common.where("starts = pages OR members > 1").groupBy("host").agg(F.collect_list("path").alias("template"))
    around = F.filter("template", lambda t: F.concat("path", F.lit("/")).startswith(F.concat(t, F.lit("/"))))
    innermost = F.array_max(F.transform(around, lambda t: F.struct(F.length(t).alias("n"), t.alias("path"))))["path"]
    repeats = (F.col("chars") == 0) | (F.col("pages") >= NOTICE_PAGES) & (F.col("low") == F.col("high"))
    slots = paths.join(templates, "host", "left").groupBy("host", F.coalesce(innermost, F.lit("")).alias("slot")).agg(
        F.sum("chars").alias("chars"), F.sum("linked").alias("linked"), F.bool_and(repeats).alias("same")
    )
    return slots.groupBy("host").applyInPandas(judged_slots, "host string, slots string, dull string")


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> tuple[DataFrame, str]:
    """``pages`` with a column of their main text, and that column's name.

    White space inside a block becomes one space, and blocks are joined by one
    space in page order. Null and empty pages have an empty text. Pages with a
    null URL, or one without a host, share one template. Repeated rows give the
    same text; a host with a single page is judged by names and links alone. An
    empty table gives an empty result.
    """
    hosts = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    counted = hosts.mapInPandas(
        _path_counts, "host string, path string, pages long, starts long, vector long, chars long, linked long, low long, high long"
    )
    paths = counted.groupBy("host", "path").agg(
        *[F.sum(c).alias(c) for c in ("pages", "starts", "chars", "linked")],
        F.sum(F.col("vector").cast("decimal(20,0)")).alias("vector"), F.min("low").alias("low"), F.max("high").alias("high"))
    templates = cut(host_slots(cut(paths)))

    @F.pandas_udf("string")
    def main_text(page_html: pd.Series, slots: pd.Series, dull: pd.Series) -> pd.Series:
        hosts: dict[tuple, tuple[set[str], set[str], dict]] = {}
        out = []
        for page, *own in zip(page_html, slots, dull, strict=True):
            key = tuple(own)
            if key not in hosts:
                hosts[key] = (*(set((lines or "").split("\n")) - {""} for lines in own), {})
            out.append(main_text_of(page, *hosts[key]))
        return pd.Series(out, dtype=object)

    name = fresh_name(pages, "main_text")
    rows = pages.select(F.struct(*pages.columns).alias("page"), host_of(F.col(url_col)).alias("host"))
    joined = rows.join(templates, "host", "left").select("page", main_text(F.col("page")[html_col], F.col("slots"), F.col("dull")).alias("text"))
    return joined.select("page.*", F.col("text").alias(name)), name


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    texts, name = extract_main_text(table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", F.col(name).alias("text"), F.length(name).cast("long").alias("n_chars"))
