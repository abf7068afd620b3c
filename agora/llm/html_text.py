"""Main text of web pages, by text density over a stream of parser events.

The page is read once.  Text between block-level tags forms lines, and each
line has a ratio of text to tags.  The ratios are smoothed with a Gaussian
over neighbouring lines; lines above a threshold form the clusters of dense
text, and these decide which part of the page is the article:

* The article or main element that holds most of the dense text is kept with
  all its lines, so that short paragraphs between long ones survive.
* A page without one is kept, but for links outside the dense clusters.
* Menus, headers, footers, sidebars, notices, adverts and forms are left out,
  whether their tags or their names say so, as in ``class="sidebar"``.  One
  that holds most of the dense text only wraps the article and is kept.

Comments of readers, scripts and styles never belong to the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.
SKIPPED = set("button canvas datalist head iframe noscript object script select style svg template textarea title".split())
# Elements beside an article, by their tag or the words of their class, id or
# role.  A name of other words, as "social-science", says something else.
BESIDE = set("aside dialog footer form header menu nav".split())
BESIDE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies dialog disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice notices pagination popup promo promotion promoted related search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
COMMENT_WORDS = set("comment comments disqus replies reply".split())
PLACE_WORDS = set(
    "area bar block bottom box btn button buttons col column container content desktop form global icons inner item items left "
    "link links list main media message mobile outer page panel post posts right row section signup site slot sticky tabs "
    "text thread top unit user wrap wrapper".split()
)
WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
SPACES = re.compile(r"\s+")
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)
SMOOTHING /= SMOOTHING.sum()


def says(names: str) -> str:
    """What the names of an element say it is: "comments", "beside" the
    article, or nothing."""
    found = ""
    for name in names.split():
        words = {w.lower() for w in WORDS.findall(name)}
        if words <= BESIDE_WORDS | COMMENT_WORDS | PLACE_WORDS:
            if words & COMMENT_WORDS:
                return "comments"
            if words & BESIDE_WORDS:
                found = "beside"
    return found


class Page(HTMLParser):
    """The elements of a page, each with its parent, and its lines: text, tags,
    characters within links and the element around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.says = ["html"], [0], [""]
        self.open, self.blocks = [0], [0]  # elements, and places of blocks among them
        self.count = Counter()
        self.lines: list[tuple[str, int, int, int]] = []
        self.parts: list[str] = []
        self.tags = self.linked = 0
        self.skipping, self.depth = "", 0

    def end_line(self) -> None:
        text = SPACES.sub(" ", "".join(self.parts)).strip()
        if text:
            self.lines.append((text, self.tags, self.linked, self.open[-1]))
        self.parts, self.tags, self.linked = [], 0, 0

    def close_down_to(self, place: int) -> None:
        for element in self.open[place:]:
            self.count[self.tag[element]] -= 1
        del self.open[place:]
        while self.blocks[-1] >= place:
            self.blocks.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipping:
            if not (self.skipping in ("head", "title") and tag in ("article", "body", "main")):
                self.depth += tag == self.skipping
                return
            self.skipping = ""
        if tag in BLOCKS:
            self.end_line()
            # Any block ends an open paragraph, and an item the one before it.
            last = self.tag[self.open[self.blocks[-1]]]
            if last == "p" or last == tag == "li":
                self.close_down_to(self.blocks[-1])
        if tag in SKIPPED:
            self.skipping, self.depth = tag, 1
            return
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        kind = says(" ".join(v for k, v in attrs if v and k in ("class", "id", "role"))) if attrs and tag not in ("html", "body", "main") else ""
        if tag == "article" and kind == "beside":
            kind = ""  # but a reader's comment can be an article of its own
        # An article has a header of its own.
        if tag in BESIDE and not (tag == "header" and self.count["article"]):
            kind = kind or "beside"
        if kind:
            self.end_line()
        if tag in BLOCKS:
            self.blocks.append(len(self.open))
        self.parent.append(self.open[-1])
        self.open.append(len(self.tag))
        self.tag.append(tag)
        self.says.append(kind)
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.skipping:
            self.depth -= tag == self.skipping
            if not self.depth or tag in ("body", "html"):
                self.skipping = ""
            return
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        if not self.count[tag]:
            return
        if tag in BLOCKS:
            while self.tag[self.open[self.blocks[-1]]] != tag:
                self.close_down_to(self.blocks[-1])
            self.close_down_to(self.blocks[-1])
        elif self.tag[self.open[-1]] == tag:
            if self.says[self.open[-1]]:
                self.end_line()
            self.close_down_to(len(self.open) - 1)

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)
            if self.count["a"]:
                self.linked += len(data)


def dense(lines: list[tuple[str, int, int, int]]) -> np.ndarray:
    """Which lines lie in clusters of dense text: the smoothed ratio of text
    to tags is at least the half of its mean, weighted by text length."""
    length = np.array([len(line[0]) for line in lines], dtype=float)
    ratio = length / np.maximum(1, [line[1] for line in lines])
    smooth = np.convolve(np.pad(ratio, 2, mode="edge"), SMOOTHING, mode="valid")
    return smooth >= 0.5 * (smooth * length).sum() / length.sum()


def main_text(html: str) -> str:
    """The article of one page, a line for each of its blocks."""
    page = Page()
    page.feed(html)
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    is_dense, parent, n = dense(page.lines), page.parent, len(page.tag)

    def inside(of_line: list[int]) -> list[int]:
        """Sums over the lines in each element, at any depth."""
        sums = [0] * n
        for (*_, element), value in zip(page.lines, of_line):
            sums[element] += value
        for element in range(n - 1, 0, -1):
            sums[parent[element]] += sums[element]
        return sums

    comments = [False] * n
    articles = [0] * n
    for element in range(1, n):
        comments[element] = comments[parent[element]] or page.says[element] == "comments"
    for element in range(n - 1, 0, -1):
        own = page.tag[element] in ("article", "main") and not comments[element]
        articles[parent[element]] += articles[element] + own
    mass = inside([len(text) * bool(d) * (not comments[e]) for (text, *_, e), d in zip(page.lines, is_dense)])
    lines = inside([1] * len(page.lines))

    def wraps(element: int) -> bool:
        """Whether it holds the article: most of the dense text, and an article
        element if the page has any."""
        holds = articles[element] if articles[0] else lines[element] > 1 and page.tag[element] in ("div", "form", "section")
        return holds and 2 * mass[element] > mass[0]

    out = [False] * n
    for element in range(1, n):
        out[element] = out[parent[element]] or comments[element] or page.says[element] == "beside" and not wraps(element)
    kept = [(line, d) for line, d in zip(page.lines, is_dense) if not out[line[3]]]
    mass = inside([len(line[0]) * bool(d) * (not out[line[3]]) for line, d in zip(page.lines, is_dense)])
    # The outermost article with most of the dense text, else such a main element.
    most = [e for e in range(1, n) if 2 * mass[e] > mass[0]]
    chosen = next((e for tag in ("article", "main") for e in most if page.tag[e] == tag), None)
    if chosen is None:
        return "\n".join(line[0] for line, d in kept if d or 2 * line[2] <= len(line[0]))
    within = [False] * n
    for element in range(chosen, n):
        within[element] = element == chosen or within[parent[element]]
    return "\n".join(line[0] for line, _ in kept if within[line[3]])


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """Main text of every page.

    Returns ``id_col``, the columns in ``keep``, ``text`` and ``n_chars`` (its
    code points).  A null or empty page has an empty text.  Repeated rows are
    read each; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("_html")]
            rest = [name for name in batch.schema.names if name != "_html"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in rest), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*rest, "_text", "_n_chars"],
            )

    slim = pages.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate((id_col, *keep))), F.col(html_col).cast("string").alias("_html"))
    kinds = [f"_{i} {slim.schema[i].dataType.simpleString()}" for i in range(1 + len(keep))]
    found = slim.mapInArrow(run, ", ".join([*kinds, "_text string", "_n_chars bigint"]))
    return found.toDF(id_col, *keep, "text", "n_chars")
