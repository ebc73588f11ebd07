"""Main text of web pages: marked-up furniture goes, and so do blocks that a site repeats on its pages.

A page is read into elements. Menus, footers, adverts, comments and the like
are known by their tag, role, class or id, unless they surround the page's
article; if the page marks its article, only that is kept. What is left may still hold furniture that nothing marks: every
element subtree is hashed, Spark counts on how many different pages of a host,
and of each section of it, each hash occurs, and subtrees found on many of them
are deleted. Outside articles a subtree has a second hash, of its tags, classes
and ids without the words: it finds menus, adverts and footers whose wording
changes from page to page, if they are mostly links or a small part of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.llm.inputs import read_table
from roadstar.session import ensure_checkpoint_dir

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
FURNITURE_TAGS = frozenset(
    "head nav footer aside form script style noscript template iframe object svg canvas math audio video button select "
    "textarea dialog menu".split())
FURNITURE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
FURNITURE_WORDS = frozenset(
    "nav navbar navigation menu submenu sidebar ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored "
    "promo promotion banner cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe "
    "subscription share sharing social related recommended recommendations comment comments disqus respond breadcrumb "
    "breadcrumbs pagination pager footer masthead toolbar widget widgets login signup copyright".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split())
#: Furniture that never surrounds a whole page; a form or an element with a telling class may.
PARTS = FURNITURE_TAGS - {"form", "head"}
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th tr tbody".split()) | INLINE
#: Prose that may be a notice; headings and cells are labels, which good pages repeat.
PASSAGES = frozenset("p li blockquote pre".split())
LABELS = PROSE - PASSAGES
#: Part of a page's text, links aside, up to which elements of one shape may be furniture.
SMALL_SHARE = 0.2
#: A start tag of the key ends an open element of the value.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE_TAGS or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in named.get("style", "").replace(" ", ""):
        return True
    words = set(re.split(r"[^a-z0-9]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", f"{named.get('class', '')} {named.get('id', '')}").lower()))
    if tag == "article":  # other words describe the page around it
        return not words.isdisjoint(("comment", "comments"))
    return named.get("role", "").lower() in FURNITURE_ROLES or bool(words & FURNITURE_WORDS) or "header" in words and not in_article


class Page:
    """The text pieces of a page that no marked furniture holds, and the element subtrees around them."""

    def __init__(self, html: str):
        spared: set[int] = set()
        self._read(html, spared)
        for tag in ("main", "article"):  # an article may lie in furniture inside the main element
            if self.hidden_articles and (around := self._around_hidden(tag)):
                spared |= around
                self._read(html, spared)
        self._keep_article()

    def _keep_article(self) -> None:
        """Only the pieces of the article, if it has any text."""
        if any(self.in_article[element] and text.strip() for element, text in self.pieces):
            self.pieces = [piece for piece in self.pieces if self.in_article[piece[0]]]

    def _around_hidden(self, tag: str) -> set[int]:
        """The page's main element or article, if furniture hides it, and the elements around it.

        A main element always counts. An article may also be a teaser in a
        box, so it needs more text than all that is kept without it; so does
        nothing inside a menu, an aside and the like, unless the rest is empty.
        """
        kept = [text for element, text in self.pieces if self.in_article[element]]
        if not any(map(str.strip, kept)):
            kept = [text for _, text in self.pieces]
        kept_chars = sum(len(text.strip()) for text in kept)
        found, most = set(), 0
        for element in self.hidden_articles:
            around, at = {element}, self.parents[element]
            while at:
                around.add(at)
                at = self.parents[at]
            tags = {self.tags[at] for at in around - {element}}
            if (self.tags[element] == "article") != (tag == "article") or "article" in tags or self.chars[element] <= most:
                continue
            if not kept_chars or tags.isdisjoint(PARTS) and (tag == "main" or self.chars[element] > kept_chars):
                found, most = around, self.chars[element]
        return found

    def _read(self, html: str, spared: set[int]) -> None:
        """Read the page anew; the elements in `spared` are no furniture."""
        self.parents, self.tags, self.digests, self.in_article = [0], [""], [0], [False]
        self.pieces: list[tuple[int, str]] = []  # (element, text); block edges are spaces
        self.hidden_articles: list[int] = []
        self.attributes = [""]
        self.chars = [0]  # text in each element, hidden or not
        open_elements, hashers = [0], [xxhash.xxh64()]
        hidden_from = 0  # depth at which furniture began, or 0

        def text(raw: str) -> None:
            if self.hidden_articles and self.tags[open_elements[-1]] not in RAW:
                self.chars[open_elements[-1]] += len(raw.strip())
            if raw and not hidden_from:
                value = unescape(raw) if "&" in raw else raw
                self.pieces.append((open_elements[-1], value))
                hashers[-1].update(" ".join(value.split()))

        def edge(tag: str) -> None:
            if tag not in INLINE and not hidden_from:
                self.pieces.append((open_elements[-1], " "))

        def close(depth: int) -> None:
            nonlocal hidden_from
            while len(open_elements) > depth:
                element = open_elements.pop()
                digest = hashers.pop().intdigest()
                self.chars[open_elements[-1]] += self.chars[element]
                self.digests[element] = digest
                if not hidden_from:
                    hashers[-1].update(f"<{self.tags[element]} {digest}>")
                if len(open_elements) == hidden_from:
                    hidden_from = 0
                edge(self.tags[element])

        at = 0
        while (token := TOKEN.search(html, at)) is not None:
            text(html[at:token.start()])
            at = token.end()
            if token[2] is None:
                continue
            tag = token[2].lower()
            if token[1]:
                depth = len(open_elements) - 1
                while depth and self.tags[open_elements[depth]] != tag:
                    depth -= 1
                if depth:
                    close(depth)
                continue
            if tag in VOID:
                edge(tag)
                continue
            if tag not in INLINE and self._paragraph(open_elements):
                close(self._paragraph(open_elements))
            elif tag in ENDS and self.tags[open_elements[-1]] in ENDS[tag]:
                close(len(open_elements) - 1)
            edge(tag)
            inside = self.in_article[open_elements[-1]]
            self.parents.append(open_elements[-1])
            self.tags.append(tag)
            self.attributes.append(token[3])
            self.digests.append(0)
            self.chars.append(0)
            marked = tag in ("article", "main") or 'role="main"' in token[3]
            self.in_article.append(inside or marked)
            if not hidden_from and len(self.tags) - 1 not in spared and _is_furniture(tag, token[3], inside):
                hidden_from = len(open_elements)
            if hidden_from and marked and not (tag == "article" and _is_furniture(tag, token[3], inside)):
                self.hidden_articles.append(len(self.tags) - 1)
            open_elements.append(len(self.tags) - 1)
            hashers.append(xxhash.xxh64())
            if tag in RAW:
                end = re.compile(rf"</{tag}\b", re.I).search(html, at)
                text(html[at:end.start() if end else len(html)])
                at = end.start() if end else len(html)
        text(html[at:])
        close(1)

    def _paragraph(self, open_elements: list[int]) -> int:
        """Depth of the open paragraph that the next block would end; 0 if there is none."""
        for depth in range(len(open_elements) - 1, 0, -1):
            tag = self.tags[open_elements[depth]]
            if tag == "p":
                return depth
            if tag not in INLINE:
                return 0
        return 0

    def text(self, templates: frozenset[int] = frozenset()) -> str:
        """Blocks in page order without the subtrees whose hash is in `templates`; white space becomes one space."""
        if not templates:
            return " ".join("".join(text for _, text in self.pieces).split())
        gone, shapes = [False] * len(self.tags), self.small_shapes()
        for element in range(1, len(self.tags)):  # parents come before their children
            gone[element] = gone[self.parents[element]] or shapes.get(element) in templates or (
                self._removable(element) and self._hash(element) in templates)
        return " ".join("".join(text for element, text in self.pieces if not gone[element]).split())

    def _removable(self, element: int) -> bool:
        """Anything a page does not mark as its article, and inside an article whole passages and all that is not prose."""
        return self.tags[element] not in ("html", "body", "article", "main") and not (
            self.in_article[element] and self.tags[element] in LABELS)

    def _hash(self, element: int) -> int:
        """The digest, with its lowest bit set for a passage of an article and for nothing else."""
        return self.digests[element] >> 1 << 1 | (self.in_article[element] and self.tags[element] in PASSAGES)

    def _label(self, element: int) -> str:
        """Tag, class and id, with all numbers alike."""
        named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(self.attributes[element])}
        return re.sub(r"[0-9]+", "0", f"{self.tags[element]} {named.get('class', '')} {named.get('id', '')}")

    def small_shapes(self) -> dict[int, int]:
        """Shape hashes of the elements outside articles that may be furniture by their shape.

        A shape is the tags, classes and ids of the elements with text in a
        subtree; equal neighbours count once. All elements of one shape must
        together be mostly links, or at most `SMALL_SHARE` of the page's other
        text, so neither articles nor their paragraphs qualify. Prose and what
        holds a main heading never do.
        """
        if all(self.in_article[element] for element, text in self.pieces if not text.isspace()):
            return {}
        count = len(self.tags)
        plain, linked, headed = [0] * count, [0] * count, [tag == "h1" for tag in self.tags]
        for element, text in self.pieces:
            plain[element] += len(text.strip())
        inner: list[list[int]] = [[] for _ in range(count)]
        shapes, totals = {}, {}
        for element in range(count - 1, 0, -1):  # children come before their parents, the last first
            if self.tags[element] == "a":
                plain[element], linked[element] = 0, plain[element] + linked[element]
            if not plain[element] + linked[element]:
                continue
            shape = xxhash.xxh64_intdigest(f"{self._label(element)} {inner[element]}", seed=1) >> 1 << 1
            around = self.parents[element]
            if inner[around][-1:] != [shape]:
                inner[around].append(shape)
            plain[around] += plain[element]
            linked[around] += linked[element]
            headed[around] |= headed[element]
            if not (self.tags[element] in PROSE or headed[element] or self.in_article[element]) and self._removable(element):
                shapes[element] = shape
                of_plain, of_linked = totals.get(shape, (0, 0))
                totals[shape] = of_plain + plain[element], of_linked + linked[element]
        small = {shape for shape, (of_plain, of_linked) in totals.items() if of_plain <= max(of_linked, SMALL_SHARE * plain[0])}
        return {element: shape for element, shape in shapes.items() if shape in small}

    def subtrees(self) -> set[int]:
        """Hashes of the removable subtrees that hold text, and of the shapes that may be furniture."""
        found, seen = set(self.small_shapes().values()), set()
        for element, text in self.pieces:
            if not text.isspace():
                while element and element not in seen:
                    seen.add(element)
                    if self._removable(element):
                        found.add(self._hash(element))
                    element = self.parents[element]
        return found


def _signed(digest: int) -> int:
    return digest - (1 << 64) if digest >> 63 else digest


def site_templates(pages: DataFrame, min_pages: int, min_share: float, min_passage_share: float) -> DataFrame:
    """(host, section, templates): hashes of subtrees on at least `min_pages` and `min_share` of the different pages.

    They are counted over each host, with an empty section, and over each of
    its sections, whose lists leave out what the host's list has. Passages of
    articles may be quoted on many pages, so they are counted over the host
    only and must be on `min_passage_share` of its pages. Pages with
    the same text count once, so copies of an article do not make it a
    template. A list is at most 1/`min_share` times as long as its pages have
    subtrees on average.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, subtrees = [], []
            for html in batch["html"]:
                page = Page(html.as_py() or "")
                texts.append(_signed(xxhash.xxh64_intdigest(page.text())))
                subtrees.append(list(map(_signed, page.subtrees())))
            yield pa.RecordBatch.from_arrays(
                [batch["host"], batch["section"], pa.array(texts, pa.int64()), pa.array(subtrees, pa.list_(pa.int64()))],
                ["host", "section", "page", "subtrees"])

    ensure_checkpoint_dir(pages.sparkSession)
    hashed = (pages.where("host <> ''").select("host", "section", "html")
              .mapInArrow(hashes, "host string, section string, page bigint, subtrees array<bigint>"))
    passage = F.col("subtree").bitwiseAND(F.lit(1)) == 1
    # The hash 0 stands for the page itself, so one count gives the pages of a host or section as well.
    counts = (hashed.select("host", F.explode(F.array(F.lit(""), "section")).alias("section"), "page", "subtrees")
              .select("host", "section", "page", F.explode(F.array_append("subtrees", F.lit(0).cast("long"))).alias("subtree"))
              .where((F.col("section") == "") | ~passage).distinct().groupBy("host", "section", "subtree").agg(F.count(F.lit(1)).alias("pages"))
              .where(F.col("pages") >= min_pages).checkpoint())
    sizes = counts.where("subtree = 0").select("host", "section", F.col("pages").alias("all_pages"))
    first_section = F.min("section").over(Window.partitionBy("host", "subtree"))
    return (counts.where("subtree <> 0").join(sizes, ["host", "section"])
            .where(F.col("pages") >= F.when(passage, min_passage_share).otherwise(min_share) * F.col("all_pages"))
            .withColumn("first_section", first_section).where("section = '' or first_section <> ''")
            .groupBy("host", "section").agg(F.collect_list("subtree").alias("templates")))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of pages that follow the templates of their host and section."""
    at, of_host, of_section = ("", 0, ""), frozenset(), frozenset()
    for batch in batches:
        rows, texts = [], []
        places = zip(*(batch[name].to_pylist() for name in ("host", "deal", "section")))
        for row, (place, templates, html) in enumerate(zip(places, batch["templates"].to_pylist(), batch["html"].to_pylist())):
            if place[:2] != at[:2]:
                of_host = of_section = frozenset()
            elif place != at:
                of_section = of_host
            at = place
            if templates is None:
                rows.append(row)
                texts.append(Page(html or "").text(of_section))
            else:
                of_section = of_host | {template % (1 << 64) for template in templates}
                of_host = of_host if place[2] else of_section
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"].take(pa.array(rows, pa.int64())), batch["url"].take(pa.array(rows, pa.int64())),
             pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.5,
                      min_passage_share: float = 0.9) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of page_id, url and html.

    A null or empty page, and one without an article, gives an empty text.
    Pages without a readable host lose marked furniture only. The section of a
    page is the first folder of its path. Other columns are not read; repeated
    rows stay repeated.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))
    folder = F.coalesce(F.regexp_extract("url", r"^[^/?#]*://[^/?#]*/([^/?#]+)/", 1), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"), F.concat(F.lit("/"), folder).alias("section"))

    # One host may have a third of all pages. Hosts with more than one part in `parts` of them, of which there are fewer than
    # `parts`, are dealt over tasks by their size, and each gets the host's short lists. Lists and pages are sorted together,
    # so the pages move once for the lists of both host and section.
    parts = min(256, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    share = F.count(F.lit(1)) * parts / F.lit(max(pages.count(), 1))
    large = F.broadcast(hosted.groupBy("host").agg(F.ceil(share).alias("deals")).where("deals > 1"))
    deals = F.coalesce("deals", F.lit(1)).cast("long")
    templates = site_templates(hosted, min_pages, min_share, min_passage_share).join(large, "host", "left") \
        .withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), deals - 1))).drop("deals")
    dealt = hosted.join(large, "host", "left").withColumn("deal", F.pmod(F.xxhash64("page_id", "url"), deals)).drop("deals")
    return (dealt.unionByName(templates, allowMissingColumns=True).repartition("host", "deal")
            .sortWithinPartitions("host", "deal", "section", F.col("templates").isNull())
            .mapInArrow(_extract, "page_id bigint, url string, text string, n_chars bigint"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, source_dir, "pages"))
