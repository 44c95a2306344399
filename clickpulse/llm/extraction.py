"""The main text of web pages.

Two kinds of evidence tell an article from what surrounds it. Markup says what
is a menu, an advert or a form, and where an article begins and ends. And what
many pages of a host have in common is boilerplate: the words of a group of its
pages are put one after another, and a suffix array of that stream brings equal
stretches together. Each group reports its stretches once, the host's groups are
compared by these reports, and what different pages share is cut out.

Both count on every host. Text that the markup leaves open, which is all text of
a page without an article element, loses what different pages share. An article
may well quote what others quote too, so a block inside an article element goes
only if all of it stands in most articles of the host: it is part of the site's
frame then, whatever its markup says.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.storage import shuffle_partitions, stored
from clickpulse.tables import read_table

#: Pages of one host whose words are sorted together; a large host has many such groups.
PAGES_PER_GROUP = 256
#: Words that a shared stretch has at least; a power of two.
SHARED_WORDS = 8

#: Share of a page's text that no menu or advert has, and of a host's articles that no quotation is in.
MOST = 2 / 3
#: Different articles that a host needs before its frame can be told from quotations.
LEAST_ARTICLES = 8
#: Pages are compared by as many of their stretches. They are clearly different if over half of these are.
SKETCH = 8

ARTICLE, OPEN = 0, 1

#: Elements that end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select
    summary table tbody td tfoot th thead title tr ul""".split())
#: Elements whose text is never read as text.
UNREAD = frozenset("""audio button canvas datalist head iframe noscript object script select style svg template textarea title
    video""".split())
#: Elements that surround an article, unless they hold it.
AROUND = frozenset("aside dialog footer menu nav".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What may stand in a head; anything else ends it.
IN_HEAD = frozenset("base head html link meta noscript script style template title".split())
#: Elements that end where one of their kind begins, and what keeps them open all the same.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select", "datalist"})}
#: Blocks that may stand in a paragraph's line without ending it.
NOT_AFTER_P = frozenset("body center dd dir dt head html legend li option select summary tbody td tfoot th thead title tr".split())

#: Names of comment areas and of menus, adverts and notices. They count as a whole class, id or
#: role, or with a known word before or behind them: site-nav, comment-list, commentlist.
COMMENTS = "comments?|disqus|discussion|repl(?:y|ies)|responses?|respond"
ASIDES = """ads?|adverts?|advertisements?|banners?|breadcrumbs?|consent|cookies?|footer|menus?|modal|nav|navigation|newsletter|
    notices?|popup|promos?|related|shar(?:e|ing)|sidebar|social|sponsor(?:ed)?|subscribe|widgets?"""
NAMED = """(?:(?:div|site|page|main|top|bottom|left|right|global|primary|secondary|reader|user|post|article|blog|cookie|social|google)[-_])?
    (?:{})(?:[-_]?(?:area|bar|block|body|box|buttons?|container|content|form|icons?|inner|item|links?|lists?|menu|notice|banner|posts?|
    section|slot|thread|unit|widget|wrap|wrapper|\\d+))*"""
IS_COMMENTS, IS_ASIDE = (re.compile(NAMED.format(names), re.VERBOSE) for names in (COMMENTS, ASIDES))


def named(attrs: list[tuple[str, str | None]], names: re.Pattern) -> bool:
    """Whether one of an element's classes, its id or its role is such a name."""
    return any(names.fullmatch(word) for name, value in attrs if name in ("class", "id", "role") for word in (value or "").lower().split())


@dataclass
class Element:
    """An open element: where its text begins, and how many articles had begun before it."""

    tag: str
    start: int
    begun: int
    unread: bool = False    # its text is not read at all
    article: bool = False
    aside: bool = False     # its text goes unless it holds an article
    unsure: bool = False    # its text goes unless it holds an article or most of the page


class PageText(HTMLParser):
    """Collects a page's blocks of text as (ARTICLE or OPEN, text).

    Nothing that holds an article is taken for a menu, a form or an advert, and
    on pages without one, nothing that only its name or its being a form speaks
    against if it holds most of the page. Both are only known further on, so the text is kept until then.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self._open: list[Element] = []
        self._unread = self._articles = self._begun = 0
        self._parts: list[str | int | None] = []  # text, and the kind of a block where one ends
        self._unsure: list[tuple[int, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._close({"head"})
        if tag in BLOCKS:
            self._end_block()
            if tag not in NOT_AFTER_P:
                self._close({"p"}, within=BLOCKS - {"p"})
        elif tag in ("br", "img"):
            self._parts.append(" ")
        if tag in VOID:
            return
        if tag in ENDED_BY:
            self._close(*ENDED_BY[tag])
        element = Element(tag, len(self._parts), self._begun, unread=tag in UNREAD)
        if tag not in ("html", "body") and not element.unread:
            comments = named(attrs, IS_COMMENTS)
            element.article = tag in ("article", "main") and not comments
            element.aside = not element.article and (comments or tag in AROUND or tag == "header" and not self._articles
                                                     or any(name == "hidden" for name, _ in attrs))
            element.unsure = not element.article and (tag == "form" or named(attrs, IS_ASIDE))
        self._open.append(element)
        self._unread += element.unread
        self._articles += element.article
        self._begun += element.article

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._close({tag})

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._parts.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()
        self._close_from(0)
        sizes = np.cumsum([0] + [len(part.strip()) if isinstance(part, str) else 0 for part in self._parts])
        for start, end in self._unsure:
            if self._begun or sizes[end] - sizes[start] <= MOST * sizes[-1]:
                self._drop(start, end)
        words: list[str] = []
        for part in self._parts:
            if isinstance(part, str):
                words.append(part)
            elif part is not None:
                text = " ".join("".join(words).split())
                words = []
                if text:
                    self.blocks.append((part, text))

    def _close(self, tags: set[str], within: Collection[str] = ()) -> None:
        """Close the innermost element of these kinds, and those left open in it."""
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at].tag in tags:
                self._close_from(at)
                return
            if self._open[at].tag in within:
                return

    def _close_from(self, at: int) -> None:
        for element in reversed(self._open[at:]):
            self._unread -= element.unread
            self._articles -= element.article
            if element.begun == self._begun:  # no article in it, nor is it one
                if element.aside:
                    self._drop(element.start, len(self._parts))
                elif element.unsure:
                    self._unsure.append((element.start, len(self._parts)))
        del self._open[at:]

    def _drop(self, start: int, end: int) -> None:
        """Take text out; the ends of blocks stay."""
        self._parts[start:end] = [None if isinstance(part, str) else part for part in self._parts[start:end]]

    def _end_block(self) -> None:
        self._parts.append(ARTICLE if self._articles else OPEN)


def page_blocks(html: str | None) -> list[tuple[int, str]]:
    """Blocks of a page's text in order, without what markup marks as menus, adverts and the like."""
    page = PageText()
    page.feed(html or "")
    page.close()
    return page.blocks


def stretches(words: np.ndarray, page: np.ndarray, least: int = SHARED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of ``least`` words begin, equal ones side by side, and which of these begin a new kind.

    ``words`` numbers the words of a stream and ``page`` says whose they are; no
    stretch crosses pages. Suffixes are ranked by their first 1, 2, 4, ... words,
    each round joining two ranks of the one before.
    """
    rank, length = np.append(words, -1) + 1, 1
    while length < least:
        ahead = np.append(rank[length:], np.zeros(min(length, len(rank)), dtype=rank.dtype))[:len(rank)]
        rank = np.unique(rank * (rank.max() + 1) + ahead, return_inverse=True)[1]
        length *= 2
    rank = rank[:-1]
    whole = np.append(page[least - 1:], np.full(least - 1, -1))[:len(page)] == page  # ends on its own page
    suffixes = np.flatnonzero(whole)[np.argsort(rank[whole], kind="stable")]
    return suffixes, np.flatnonzero(np.diff(rank[suffixes], prepend=-1))


def stretch_codes(words: np.ndarray, starts: np.ndarray, least: int = SHARED_WORDS) -> np.ndarray:
    """64-bit codes of the stretches that begin at ``starts``, the same in every group."""
    code = np.zeros(len(starts), dtype=np.uint64)
    for ahead in range(least):
        code = code * np.uint64(0x9E3779B97F4A7C15) + words[starts + ahead].astype(np.uint64)
    return code.view(np.int64)


def word_codes(pages: Iterable[Iterable[str]]) -> list[np.ndarray]:
    """The words of each page's blocks as 32-bit codes, which are the same wherever a word stands."""
    split = [[word for text in texts for word in text.split(" ")] for texts in pages]
    words, known = pd.factorize(np.array([word for page in split for word in page], dtype=object))
    codes = pd.util.hash_array(known, categorize=False).astype(np.uint32).view(np.int32)[words]
    return np.split(codes, np.cumsum([len(page) for page in split])[:-1])


def word_stream(pages: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The pages' words one after another, and the page of each."""
    pages = list(pages)
    return np.concatenate(pages).astype(np.int32), np.repeat(np.arange(len(pages)), [len(page) for page in pages])


def page_sketches(codes: np.ndarray, page: np.ndarray) -> np.ndarray:
    """A row of SKETCH small numbers per page that has stretches, from the codes of all its stretches.

    Each is what a hash of its own makes the least of, so two pages have as many
    of them in common as they have stretches in common.
    """
    order = np.argsort(page, kind="stable")
    first = np.flatnonzero(np.diff(page[order], prepend=-1))
    mixed = [(codes.view(np.uint64) ^ np.uint64(n * 0x9E3779B97F4A7C15 >> 3)) * np.uint64(0xD6E8FEB86659FD93) for n in range(1, SKETCH + 1)]
    return np.stack([np.minimum.reduceat((one ^ one >> np.uint64(32))[order] * np.uint64(0xD6E8FEB86659FD93), first) % np.uint64(127)
                     for one in mixed], axis=1).astype(np.int8)


def group_stretches(group: pd.DataFrame) -> pd.DataFrame:
    """Each stretch of a group once, with what the host's other groups have to know of it.

    That is the least and greatest sketches of the pages it is on, whether an
    open page has it, and, if over half as many articles as it takes for a frame
    do, their number. Only such stretches are listed where all pages have an article.
    Pages with the same least stretch are copies and count as one article.
    """
    has_article = group["has_article"].to_numpy(dtype=bool)
    opened = group["opened"].iloc[0] or not has_article.all()
    words, page = word_stream(group["words"])
    suffixes, first = stretches(pd.factorize(words)[0], page) if opened or len(group) >= LEAST_ARTICLES else (page[:0], page[:0])
    if not len(suffixes):
        return group[["host", "part"]].iloc[:0].assign(stretch=0, least=None, greatest=None, wanted=False, articles=0, of=0)
    stretch, on = stretch_codes(words, suffixes), page[suffixes]
    kind = np.repeat(np.arange(len(first)), np.diff(first, append=len(suffixes)))
    article = pd.Series(stretch).groupby(on).transform("min").where(has_article[on])
    of = article.nunique()
    often = (np.bincount(kind) > of * MOST / 2)[kind]
    articles = np.zeros(len(first), dtype=np.int64)
    counts = article[often].groupby(kind[often]).nunique()
    articles[counts.index] = counts.where(counts > of * MOST / 2, 0)
    found = pd.DataFrame({"host": group["host"].iloc[0], "part": group["part"].iloc[0], "stretch": stretch[first],
                          "least": None, "greatest": None, "wanted": False, "articles": articles, "of": of})
    if not opened:
        return found[articles > 0]
    sketches = np.zeros((len(group), SKETCH), dtype=np.int8)
    sketches[np.unique(on)] = page_sketches(stretch, on)
    return found.assign(least=list(np.minimum.reduceat(sketches[on], first)), greatest=list(np.maximum.reduceat(sketches[on], first)),
                        wanted=np.logical_or.reduceat(~has_article[on], first))


def cut_shared(group: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
    """Text of a group's pages without the stretches that are shared; blocks that are shared throughout go.

    From an article only blocks go that belong to the host's frame throughout.
    """
    words, page = word_stream(word_codes(group["texts"]))
    whole = np.flatnonzero(page[SHARED_WORDS - 1:] == page[:len(page) - SHARED_WORDS + 1]) if len(page) >= SHARED_WORDS else page[:0]
    has_article, codes = group["has_article"].to_numpy(dtype=bool), stretch_codes(words, whole)
    starts = whole[np.where(has_article[page[whole]], np.isin(codes, shared.loc[shared["frame"], "stretch"].to_numpy(dtype=np.int64)),
                            np.isin(codes, shared.loc[shared["differs"], "stretch"].to_numpy(dtype=np.int64)))]
    size = len(words) + SHARED_WORDS
    cut = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(starts + SHARED_WORDS, minlength=size)) > 0
    texts, at = [], 0
    for blocks, kinds, in_article in zip(group["texts"], group["kinds"], has_article):
        kept = []
        for text, kind in zip(blocks, kinds):
            own = text.split(" ")
            gone, at = cut[at:at + len(own)], at + len(own)
            if in_article and kind == ARTICLE and not gone.all():
                kept.append(text)
            elif not in_article and not gone.all():
                kept.append(" ".join(word for word, out in zip(own, gone) if not out))
        texts.append("\n\n".join(kept))
    return group[["page_id", "url"]].assign(text=texts)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space in a block becomes one space,
    and blocks are joined by an empty line. A null or empty page gives an empty
    text. Rows that repeat stay. Copies of a page, even with another menu or
    frame, count as one page, so that a story kept twice is not taken for
    boilerplate. The pages of every host are compared; those without a host in
    their url are compared among themselves.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = [page_blocks(html) for html in batch["html"]]
            yield batch[["page_id", "url", "host"]].astype({"page_id": "Int64"}).assign(
                kinds=[[kind for kind, _ in one] for one in blocks], texts=[[text for _, text in one] for one in blocks])

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_PER_GROUP):
                some = batch.iloc[start:start + PAGES_PER_GROUP]
                yield some.drop(columns="texts").assign(words=word_codes(some["texts"]))

    parsed = stored(pages.select("page_id", "url", "html", host.alias("host")).mapInPandas(
        parse, "page_id long, url string, host string, kinds array<int>, texts array<string>")
        .withColumn("has_article", F.array_contains("kinds", ARTICLE)), "pages", "zstd")

    # Only hosts of several groups are listed, so the list is short.
    large = stored(parsed.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / PAGES_PER_GROUP).alias("groups"),
                                              (~F.bool_and("has_article")).alias("opened")).where("groups > 1"), "hosts")
    grouped = (parsed.join(large, "host", "left").fillna({"groups": 1, "opened": False})
               .withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.col("groups"))))
    partitions = shuffle_partitions(pages)
    numbered = grouped.select("host", "part", "opened", "has_article", "texts").mapInPandas(
        number, "host string, part long, opened boolean, has_article boolean, words array<int>")
    found = stored(numbered.repartition(partitions, "host", "part")  # not by host alone, as the join may leave it
                   .groupBy("host", "part").applyInPandas(
                       group_stretches, "host string, part long, stretch long, least array<tinyint>, greatest array<tinyint>, "
                                        "wanted boolean, articles long, of long"), "stretches")
    differing = sum((F.max(F.get("greatest", F.lit(n))) > F.min(F.get("least", F.lit(n)))).cast("int") for n in range(SKETCH))
    shared = (found.groupBy("host", "stretch")
              .agg(F.coalesce(differing > SKETCH // 2, F.lit(False)).alias("differs"), F.count_if(F.col("articles") > 0).alias("often"),
                   ((F.sum("articles") >= LEAST_ARTICLES) & (F.sum("articles") > MOST * F.sum("of"))).alias("frame"))
              .join(large.select("host", "groups"), "host", "left")
              .select("host", "stretch", "differs", (F.col("frame") & (F.col("often") == F.coalesce("groups", F.lit(1)))).alias("frame"))
              .where("differs OR frame"))
    cuts = stored(found.select("host", "part", "stretch", "wanted").join(shared, ["host", "stretch"]).where("wanted OR frame"), "cuts")

    framed = cuts.where("frame").select("host", F.lit(True).alias("framed")).distinct()
    judged = grouped.join(framed, "host", "left")
    article = F.filter("texts", lambda text, at: F.get("kinds", at) == ARTICLE)
    articles = judged.where("has_article AND framed IS NULL").select("page_id", "url", F.array_join(article, "\n\n").alias("text"))
    others = judged.where("NOT has_article OR framed").select("page_id", "url", "host", "part", "kinds", "texts", "has_article")
    return articles.unionByName(
        others.repartition(partitions, "host", "part").groupBy("host", "part")
        .cogroup(cuts.repartition(partitions, "host", "part").groupBy("host", "part"))
        .applyInPandas(cut_shared, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of a folder: page_id, url, text and n_chars, its code points."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
