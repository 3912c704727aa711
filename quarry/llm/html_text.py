"""Main text of web pages by two-pass block rules.

The page is cut into blocks of text.  The first pass decides the clear blocks by
length, link density and stop-word density.  The second gives every short or
otherwise ambiguous block the label of its nearest decided neighbour.

Names such as "sidebar" mark what surrounds an article, but also wrappers of whole pages
("content-sidebar-wrap"), and some pages lie inside one form.  So blocks inside such elements are
judged apart, and taken only where the page has no article element with text and they hold more
text than what is outside.  Readers' comments must hold far more.

Stop words tell prose from lists only in the languages they come from.  A page in another
language is judged by length and link density alone.  Reading takes time in proportion to a page's
length, however broken it is.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he in is it its not of on or she that the their they this to "
    "was we were will with you "
    "als auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im in ist mit nach nicht "
    "sich sie sind und von war wie wird zu zum zur "
    "au aux avec ce ces cette dans de des du elle en est et il ils la le les leur mais ne nous on ou par pas plus "
    "pour que qui sa se ses son sont sur un une vous "
    "al como con de del el ella en es esta este fue ha la las lo los más no o para pero por que se si sin su sus "
    "un una y".split()
)

#: Elements whose content is never prose.
HIDDEN = frozenset("script style noscript template svg math iframe object canvas head title textarea".split())
#: Elements that hold what surrounds an article.
SURROUNDINGS = frozenset("nav footer aside menu dialog select button fieldset label".split())
#: Elements that hold the article.
MAIN = frozenset(("article", "main"))
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr param".split())
#: Elements that run on inside a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open one of the same name; every block ends an open paragraph.
SIBLINGS = frozenset("li dt dd tr td th option".split())
#: Words in class, id or role that name what surrounds an article.
HINTS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies "
    "footer masthead menu nav navbar navigation newsletter notice notification popup promo related "
    "share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: The same for what readers wrote.
READERS = frozenset("comment comments disqus reply replies".split())
#: Words that make a name tell what a whole page has, as in "with-comments".
HAVING = frozenset("has with no without".split())

# A tag ends at the first ">" outside quotes or, where a quote is never closed, at the first one.  Nothing outside
# quotes runs past the next "<", so a page full of open tags is still read once.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|"
    r"<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+(?=>)|[^<>]*+)>|"
    r"</?[a-zA-Z][^<>]*+\Z",
    re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")
_PART = re.compile(r"[a-z]+")
#: Letters of scripts that take about a third of the letters that others need.
_DENSE_SCRIPT = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\U00020000-\U0003ffff]")

SHORT, LONG = 70, 200
#: Parts of a page: the article, and what is never text.  Others are numbered by the hinted elements they stand in,
#: of which those for readers' comments count ``BY_READERS``.
ARTICLE, OFF = -1, -2
BY_READERS = 1_000_000
#: Readers' comments are taken if they hold this many times the text outside.  They are often longer than their
#: article, but rarely so much.
OUTWEIGH = 4
MAX_LINK_DENSITY = 0.33
MIN_STOP_DENSITY = 0.2
#: A page with a smaller share of stop words is in a language without any here.
KNOWN_LANGUAGE = 0.05


def _hint(attributes: str) -> int:
    """What class, id and role say: ``BY_READERS`` for comments, 1 for menus, adverts and the like, else 0."""
    found = 0
    for names in _NAMES.findall(attributes):
        for name in "".join(names).lower().split():
            parts = _PART.findall(name)
            if HAVING.isdisjoint(parts):
                found = max(found, BY_READERS * (not READERS.isdisjoint(parts)), not HINTS.isdisjoint(parts))
    return found


def blocks(page: str) -> Iterator[tuple[str, int, int]]:
    """The page's blocks outside hidden and surrounding elements, in order.

    Yields text (references decoded, white space folded), the number of its
    characters inside links, and its part: ``ARTICLE``, or the number of hinted elements
    around it.  An article element inside a hinted one is an article again, unless readers wrote there.
    """
    # Open elements: name, part, and how many are open up to the last one that is not inline.
    opened: list[tuple[str, int, int]] = []
    names: Counter[str] = Counter()
    endless: set[str] = set()  # hidden elements that no end tag follows any more
    text: list[str] = []
    linked = 0
    links = 0
    part = 0
    at = 0

    def close(depth: int) -> int:
        names.subtract(name for name, _, _ in opened[depth:])
        del opened[depth:]
        return opened[-1][1] if opened else 0

    found = _TOKEN.search(page)
    while True:
        if part != OFF:
            piece = page[at : found.start() if found else len(page)]
            if piece:
                text.append(piece)
                if links:
                    linked += len(piece.strip())
        name = (found[2] or "").lower() if found else ""
        if (not found or (name and name not in INLINE)) and text:
            block = " ".join(html.unescape("".join(text)).split())
            if block:
                yield block, linked, part
            text, linked = [], 0
        if not found:
            return
        at = found.end()
        if not name:
            pass
        elif found[1]:
            if name == "a":
                links = max(0, links - 1)
            if names[name] > 0:
                part = close(next(i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name))
        elif name in HIDDEN:
            end = None
            if name not in endless:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            if end:
                at = end.end()
            else:
                endless.add(name)
                at = len(page) if name in ("script", "style") else at
        elif name == "br":
            text.append(" ")
        elif name not in VOID:
            if name == "a":
                links += 1
            elif name not in INLINE:
                top = opened[-1][2] if opened else 0
                if top and (opened[top - 1][0] == "p" or opened[top - 1][0] == name in SIBLINGS):
                    part = close(top - 1)
            if part != OFF and name not in ("html", "body"):
                hint = _hint(found[3])
                if name in SURROUNDINGS or (name == "header" and part != ARTICLE) or (hint and name in INLINE):
                    part = OFF
                elif hint or name == "form":
                    part = max(part, 0) + max(hint, 1)
                elif name in MAIN and part < BY_READERS:
                    part = ARTICLE
            if name not in INLINE:
                opened.append((name, part, len(opened) + 1))
                names[name] += 1
            elif part == OFF:
                opened.append((name, part, opened[-1][2] if opened else 0))
                names[name] += 1
        found = _TOKEN.search(page, at)


def _stop_words(block: str) -> tuple[int, int]:
    """Stop words and all words of ``block``."""
    words = _WORD.findall(block.lower())
    return sum(map(STOP_WORDS.__contains__, words)), len(words)


def _text_blocks(found: list[tuple[str, int, bool]], known: bool) -> list[int]:
    """Places of the blocks (text, characters in links, in the article) that are text.

    The first pass marks long prose as text and blocks of links or long lists as boilerplate.  Where it finds no
    text at all, shorter prose is enough, and at last any block without links.  Inside an article element an
    undecided block looks only at its neighbours there and counts as text when none is decided.  Elsewhere it
    takes the label of the nearest decided block, the earlier one on a tie.  ``known`` tells whether stop words
    can be expected.
    """
    sizes = [len(block) + 2 * len(_DENSE_SCRIPT.findall(block)) for block, _, _ in found]
    dense = []
    for (block, _, _), size in zip(found, sizes, strict=True):
        stops, words = _stop_words(block) if known and size >= SHORT else (1, 1)
        dense.append(stops >= MIN_STOP_DENSITY * max(1, words))
    labels: list[bool | None] = []
    for enough in (LONG, SHORT, 0):
        labels = []
        for (block, linked, main), size, prose in zip(found, sizes, dense, strict=True):
            if linked > MAX_LINK_DENSITY * len(block):
                labels.append(False)
            elif size < SHORT:
                labels.append(None if enough else True)
            elif prose and (main or size >= enough):
                labels.append(True)
            else:
                labels.append(None if prose or main else False)
        if any(labels) or any(main for _, _, main in found):
            break
    before: list[tuple[int, bool] | None] = []
    last: dict[bool, tuple[int, bool]] = {}
    for i, (label, (_, _, main)) in enumerate(zip(labels, found, strict=True)):
        if label is not None:
            last[main] = (i, label)
        before.append(last.get(main))
    kept = []
    last = {}
    for i in range(len(found) - 1, -1, -1):
        main = found[i][2]
        if labels[i] is not None:
            last[main] = (i, labels[i])
        near = [x for x in (before[i], last.get(main)) if x]
        label = min(near, key=lambda x: abs(x[0] - i))[1] if near else main
        if label:
            kept.append(i)
    return kept


def main_text(page: str | None) -> str:
    """The article of ``page``, one line per block; "" for null and for pages without text."""
    if not page:
        return ""
    found = list(blocks(page))
    stops, words = map(sum, zip(*(_stop_words(block) for block, _, _ in found), strict=True)) if found else (0, 0)
    parts: dict[int, list[int]] = {}
    for i, (_, _, part) in enumerate(found):
        parts.setdefault(max(part, 0), []).append(i)
    kept: list[int] = []
    size = 0
    for part, places in sorted(parts.items()):
        chosen = _text_blocks(
            [(found[i][0], found[i][1], found[i][2] == ARTICLE) for i in places], stops >= KNOWN_LANGUAGE * words
        )
        length = sum(len(found[places[k]][0]) for k in chosen)
        if length > size * (OUTWEIGH if part >= BY_READERS else 1):
            kept += [places[k] for k in chosen]
            size += length
        if not part and any(found[i][2] == ARTICLE for i in kept):
            break
    return "\n".join(found[i][0] for i in sorted(kept))


def extract_main_text(pages: DataFrame, html_column: str = "html", output: str = "main_text") -> DataFrame:
    """``pages`` with the main text of ``html_column`` in a new column ``output``.

    All other columns pass through.  A column already called ``output`` is replaced.
    """
    ship_package(pages.sparkSession)
    kept = [c for c in pages.columns if c != output]
    frame = pages.select(*(f"`{c}`" for c in kept))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(kept.index(html_column)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*kept, output])

    return frame.mapInArrow(extract, f"{schema}, `{output}` string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (its code points)."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, output="text").selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"
    )
