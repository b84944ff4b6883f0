"""The main text of web pages, by rules for blocks in two passes."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import small_batches

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
the of and to a in is that it for was with as on be at by this are from or an not have but
der die und den von zu das mit ist des auf für im nicht ein eine als auch es dem sich wie
de la le et les des en un du une que est pour qui dans par sur au plus ce ne pas il avec
el y los se del las por con no su para al lo como más o pero sus
""".split())

#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|iframe|object|svg|math|canvas|audio|video|select|textarea|button|title"
#: Elements that start and end a block.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section
summary table tbody td tfoot th thead tr ul
""".split())
#: Of these, the ones that are closed by their end tag only, and so hold what lies between.
HOLDERS = BLOCKS - frozenset("p li dd dt hr td th tr h1 h2 h3 h4 h5 h6 html".split())
#: Elements and roles that hold no part of the article.
ASIDE = frozenset("nav footer aside dialog menu head".split())
ASIDE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert menu".split())
#: Words in a class or id that say the same, as a form does, unless the element holds the article.
ASIDE_NAMES = frozenset("""
ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
consent cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter
notice notification pagination pager popup promo promotion related replies reply respond share sharing
sidebar signup social sponsor sponsored subscribe subscription teaser toolbar widget
""".split())

#: Of these, the ones of what readers write, which may be longer than the article.
REPLY_NAMES = frozenset("comment comments disqus replies reply respond".split())

#: Without an article element elsewhere, more than this share of the page's text is the article; replies need more.
MOST, MOST_OF_REPLIES = 0.5, 0.9
#: Least share of the page's text that tells the main one of several article elements.
MAIN = 0.25
SHORT = 70
LINKED = 0.5
STOPPED = 0.25

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)


@dataclass
class Block:
    outside: bool
    article: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


@dataclass
class Part:
    """An element from its first block up to another; ``most`` is set if it is an aside with no larger share of the text."""
    start: int
    article: bool
    most: float | None
    end: int = 0


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in page order, white space made single."""
    found: list[Block] = []
    parts: list[Part] = []
    holders: list[tuple[str, bool, bool, Part]] = [("", False, False, Part(0, False, None))]
    current, links, done = Block(False, False), 0, 0

    def text_until(end: int) -> None:
        if end > done:
            part = unescape(html[done:end])
            current.parts.append(part)
            if links:
                current.linked += len("".join(part.split()))

    for tag in _MARKUP.finditer(html):
        text_until(tag.start())
        done = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            links = 0 if tag[2] else 1
        elif name == "br":
            current.parts.append(" ")
        elif name in BLOCKS:
            found.append(current)
            links = 0
            _, outside, article, _ = holders[-1]
            if not tag[2]:
                part = Part(len(found), name in ("article", "main"), _most_as_aside(name, tag[4]), len(found) + 1)
                parts.append(part)
                article = article or part.article
                outside = outside or _is_aside(name, tag[4], article)
                if name in HOLDERS:
                    holders.append((name, outside, article, part))
            elif name in HOLDERS and any(name == held for held, *_ in holders):
                closed = ""
                while closed != name:
                    closed, _, _, part = holders.pop()
                    part.end = len(found)
                _, outside, article, _ = holders[-1]
            current = Block(outside, article)
    text_until(len(html))
    found.append(current)
    for *_, part in holders:
        part.end = len(found)
    for block in found:
        block.text = " ".join("".join(block.parts).split())
    _leave_out_asides(found, parts)
    return [block for block in found if block.text]


def _leave_out_asides(found: list[Block], parts: list[Part]) -> None:
    """Marks the blocks of forms and of elements named as asides, but for those that hold the article."""
    upto = [0, *accumulate(0 if block.outside else len(block.text) for block in found)]
    size = lambda part: upto[part.end] - upto[part.start]
    articles = [part for part in parts if part.article and part.most is None and size(part)]
    main = max(articles, key=size, default=None)
    if main and len(articles) > 1 and size(main) < MAIN * upto[-1]:
        main = None
    holds = lambda outer, inner: outer.start <= inner.start and inner.end <= outer.end
    asides = [0] * (len(found) + 1)
    for part in parts:
        if part.most is None or (main and holds(part, main)):
            continue
        if size(part) <= part.most * upto[-1] or (main and not holds(main, part)):
            asides[part.start] += 1
            asides[part.end] -= 1
    for block, around in zip(found, accumulate(asides)):
        block.outside = block.outside or around > 0


def _named(attributes: str, role: bool) -> set[str]:
    """The words of an element's role, or of its class and id."""
    return {word for kind, value in _NAMES.findall(attributes) if (kind.lower() == "role") == role
            for word in re.split(r"[^a-z]+", value.lower())}


def _is_aside(name: str, attributes: str, article: bool) -> bool:
    """Whether an element is an aside whatever it holds."""
    return (name in ASIDE or (name == "header" and not article)
            or (name not in ("body", "html") and bool(_named(attributes, role=True) & ASIDE_ROLES)))


def _most_as_aside(name: str, attributes: str) -> float | None:
    """The largest share of the page's text with which an element is an aside by its name; None if it isn't named so."""
    if name in ("body", "html"):
        return None
    words = _named(attributes, role=False) & ASIDE_NAMES
    if words & REPLY_NAMES:
        return MOST_OF_REPLIES
    return MOST if words or name == "form" or "form" in _named(attributes, role=True) else None


def decided(block: Block) -> bool | None:
    """Whether the block is main text, by itself; None for a short block that doesn't say."""
    letters = len("".join(block.text.split()))
    linked = block.linked > LINKED * letters
    if block.outside or (linked and (not block.article or len(block.text) < SHORT)):
        return False
    if len(block.text) < SHORT:
        return None
    words = block.text.lower().split()
    prose = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= STOPPED * len(words)
    # A paragraph of an article stays even if most of it is a link.
    return prose or (block.article and not linked)


def main_text(html: str) -> str:
    """The article of a page, its blocks parted by an empty line; empty if it has none.

    Forms and elements whose class or id names an aside are left out, unless they
    hold the page's main article or, where that isn't elsewhere, most of its text.

    The first pass decides blocks by where they stand, how much of them is
    links, their length and their share of stop words. In the second, each short
    undecided block is judged as the nearest decided one is, on a tie as the one
    before; blocks inside an article element look there only, and stay if
    nothing there is decided.
    """
    page = blocks(html)
    first = [decided(block) for block in page]
    before, after = _nearest(page, first), _nearest(page[::-1], first[::-1])[::-1]
    kept = []
    for i, (block, verdict) in enumerate(zip(page, first)):
        if verdict is None:
            near = [(gap, side, found) for side, (gap, found) in enumerate((before[i], after[i])) if found is not None]
            verdict = min(near)[2] if near else block.article
        if verdict:
            kept.append(block.text)
    return "\n\n".join(kept)


def _nearest(page: list[Block], first: list[bool | None]) -> list[tuple[int, bool | None]]:
    """For each block the distance to the last decided one before it, and its verdict."""
    last: dict[bool, tuple[int, bool | None]] = {True: (0, None), False: (0, None)}
    out = []
    for i, (block, verdict) in enumerate(zip(page, first)):
        at, found = last[block.article]
        out.append((i - at, found))
        if verdict is not None and not (block.article and not verdict):
            last[block.article] = (i, verdict)
    return out


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Adds the main text of each page's whole HTML as column ``text``.

    Character references are decoded; a missing or empty page has an empty text.
    Other columns stay as they are, and one named as ``text`` is replaced.
    """
    own = [F.col(f"`{c}`") for c in pages.columns if c not in (text, html)]
    carried = pages.select(F.struct(*own, F.lit(None).cast("boolean").alias("_")).alias("row"), F.col(html).alias("html"))
    kind = carried.schema["row"].dataType.simpleString()

    def extracted(batches):
        for batch in small_batches(batches, "html"):
            texts = [main_text(page) if page else "" for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    found = carried.mapInArrow(extracted, f"row {kind}, text string")
    return found.select("row.*", F.col("text").alias(text)).drop("_")
