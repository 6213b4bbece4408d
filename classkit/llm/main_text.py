"""Main text of web pages as the best-scoring stretch of words and tags.

Words score positive and tags negative, so the article, where words are dense, is the contiguous
stretch with the largest sum.  One linear scan finds it.  What a tag costs, and which elements
do not count, is learned from pages whose article is marked.  Elements that do not count score
nothing, so a box inside the article, however long, does not part its beginning from its end.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classkit.llm.samples import hashed_sample
from classkit.sources.tables import read_table

LABELLED_PAGES = 400  # marked pages that weights are learned from, at most
MARKS = ("article", "main")  # elements that mark the article; they cost nothing themselves

_TAG = re.compile(r"<(?:!--|[!?]|(/?)([a-z][^\s/>]*))", re.I)
_TAG_STOP = re.compile(r"""=\s*(["'])|>""")
_UNREAD = {t: re.compile(rf"</{t}\s*>", re.I) for t in "script style noscript template title textarea svg iframe".split()}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
                    "time tt u var wbr".split())
_NEVER_CLOSED = frozenset("area base br col embed hr img input link meta source track wbr p li dt dd tr td th option".split())
# Elements, classes, ids and roles that hold no article unless marked pages say otherwise.
_OUTSIDE = frozenset("nav header footer aside form menu button select dialog ad ads advert advertisement banner breadcrumb breadcrumbs "
                     "comment comments cookie cookies consent disclaimer menubar navbar navigation newsletter notice popup promo "
                     "related replies share sharing sidebar signup social sponsored subscribe toolbar widget".split())
_PRIOR = 20  # words of evidence that such a name counts for
_PLAIN = frozenset("html body div section ul ol dl table tbody thead tfoot center".split())  # elements that say nothing of their text
_HIGHEST_COST = 0.5  # in words, so that a list or a rare tag does not end an article
_WRAPPED = 50  # words inside an element for each one outside, from which on it is taken to hold the whole page


@dataclass
class Element:
    """An open or closed element; elements stand in the order in which they begin, so parents come first."""

    tag: str
    names: tuple[str, ...]  # its tag, unless that says nothing, and its classes, id and role
    parent: int
    words: int = 0  # in it and all that it holds
    marked_words: int = 0  # those in a marked article
    holds_mark: bool = False


@dataclass
class Page:
    """``pieces`` are (text, "", element) for a text between two tags, and ("", tag, element) for a tag."""

    pieces: list[tuple[str, str, int]]
    elements: list[Element]
    marked: list[bool]  # whether each element lies in a marked article


def _tag_end(html: str, at: int, missing: set[str]) -> int:
    """The position after the tag that is open at ``at``, or 0; ``missing`` gathers what does not occur again."""
    while ">" not in missing:
        stop = _TAG_STOP.search(html, at)
        if not stop:
            missing.add(">")
        elif not stop[1]:
            return stop.end()
        else:
            end = -1 if stop[1] in missing else html.find(stop[1], stop.end())
            if end < 0:
                missing.add(stop[1])
            at = end + 1 if end >= 0 else stop.end()
    return 0


def parse(html: str) -> Page:
    """The page in one pass; an end tag closes everything opened since its start tag."""
    page, open_, at, missing = Page([], [Element("", (), 0)], [False]), [0], 0, set()
    places: dict[str, list[int]] = {}  # per tag, where it stands among the open elements
    tag = _TAG.search(html)
    while tag:
        name, end = (tag[2] or "").lower(), 0
        if tag[0] == "<!--":
            end = html.find("-->", tag.end()) + 3
            end = end if end > 2 else len(html)
        elif ">" not in missing:
            end = _tag_end(html, tag.end(), missing) if name else html.find(">", tag.end()) + 1
        if not end:  # a tag that never ends is text, as is all that follows
            break
        page.pieces.append((html[at:tag.start()], "", open_[-1]))
        if name in _UNREAD and not tag[1]:
            close = _UNREAD[name].search(html, end)
            end = close.end() if close else len(html)
        elif name:
            if tag[1]:
                page.pieces.append(("", name, open_[-1]))
                if places.get(name):
                    depth = places[name][-1]
                    for i in open_[depth:]:
                        places[page.elements[i].tag].pop()
                    del open_[depth:]
            else:
                if name not in _NEVER_CLOSED and name not in _INLINE and html[end - 2] != "/":
                    found = " ".join("".join(x) for x in _NAMES.findall(html, tag.end(), end)).lower().split()
                    places.setdefault(name, []).append(len(open_))
                    page.elements.append(Element(name, tuple(sorted({*found, name} - _PLAIN)), open_[-1], holds_mark=name in MARKS))
                    page.marked.append(page.marked[open_[-1]] or name in MARKS)
                    open_.append(len(page.elements) - 1)
                page.pieces.append(("", name, open_[-1]))
        at, tag = end, _TAG.search(html, end)
    page.pieces.append((html[at:], "", open_[-1]))
    for text, _, i in page.pieces:
        n = len(text.split())
        page.elements[i].words += n
        page.elements[i].marked_words += n if page.marked[i] else 0
    for element in reversed(page.elements[1:]):
        above = page.elements[element.parent]
        above.words += element.words
        above.marked_words += element.marked_words
        above.holds_mark |= element.holds_mark
    return page


@dataclass
class Weights:
    """Cost per tag, and names of elements whose words and tags do not count."""

    tags: dict[str, float]
    outside: frozenset[str]

    def counts(self, page: Page) -> list[bool]:
        """Whether the words and tags of each element count.

        An element that holds a marked article or all but the whole page does, whatever its name.
        """
        named = [any(k in self.outside for k in e.names) for e in page.elements]
        plain = [True]
        for e, n in zip(page.elements[1:], named[1:]):
            plain.append(plain[e.parent] and not n)
        rest = sum(len(text.split()) for text, _, i in page.pieces if plain[i])
        counts = [True]
        for e, n in zip(page.elements[1:], named[1:]):
            wraps = (e.tag in _PLAIN or e.tag == "form") and rest * _WRAPPED < e.words
            counts.append(counts[e.parent] and (not n or e.holds_mark or wraps))
        return counts


def learn_weights(pages: list[str]) -> Weights:
    """Weights from pages with marked articles; with none, names in ``_OUTSIDE`` decide alone."""
    tags: dict[str, list[int]] = {}
    words: dict[str, list[int]] = {name: [0, _PRIOR] for name in _OUTSIDE}
    for page in map(parse, pages):
        for _, tag, i in page.pieces:
            if tag:
                tags.setdefault(tag, [0, 0])[not page.marked[i]] += 1
        for e in page.elements:
            for name in e.names:
                found = words.setdefault(name, [0, 0])
                found[0] += e.marked_words
                found[1] += e.words - e.marked_words
    costs = {t: min(max(0.1, log((outside + 1) / (inside + 1))), _HIGHEST_COST) for t, (inside, outside) in tags.items() if t not in MARKS}
    return Weights(costs, frozenset(k for k, (inside, outside) in words.items() if outside > 9 * inside and k not in MARKS))


def main_text(html: str, weights: Weights) -> str:
    """The blocks of the best stretch, joined by one space, without the words that do not count."""
    page = parse(html)
    counts, pieces = weights.counts(page), page.pieces
    best, best_sum, start, total = (0, 0), 0.0, 0, 0.0
    for i, (text, tag, element) in enumerate(pieces):
        if not counts[element]:
            continue
        if tag:
            total -= 0.0 if tag in MARKS else weights.tags.get(tag, 0.1)
        else:
            total += len(text.split())
        if total <= 0:
            start, total = i + 1, 0.0
        elif total > best_sum:
            best, best_sum = (start, i + 1), total
    kept = [unescape(text) if not tag and counts[e] else "" if tag in _INLINE else " " for text, tag, e in pieces[slice(*best)]]
    return " ".join("".join(kept).split())


def extract_main_text(pages: DataFrame, weights: Weights, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text; a null, empty or wordless page has an empty one.

    An input column ``text`` is replaced; repeated rows and an empty table stay as they are.
    """
    pages = pages.select(*(c for c in pages.columns if c != "text" or c == html_col))

    def run(batches):
        for batch in batches:
            html = batch["row"].field(batch["row"].type.get_field_index(html_col))
            text = pa.array([main_text(x.as_py() or "", weights) for x in html], pa.string())
            yield pa.RecordBatch.from_arrays([batch["row"], text], names=["row", "text"])

    rows = pages.select(F.struct("*").alias("row"))
    kept = [F.col("row")[c].alias(c) for c in pages.columns if c != "text"]
    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("text", T.StringType())])).select(*kept, "text")


def fit_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", *, sample: int = LABELLED_PAGES) -> Weights:
    """Weights from at most ``sample`` pages with a marked article, picked by the hash of their id."""
    marked = F.when(F.col(html_col).rlike("(?i)<(" + "|".join(MARKS) + r")\b"), "marked")
    rows = hashed_sample(pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"), marked.alias("label")), "id", "label", sample)
    return learn_weights([r["html"] for r in rows.collect()])


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, fit_main_text(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
