"""The main text of web pages by two passes of block rules.

A page is cut into blocks: the text between tags that start a new line. The first pass decides the
clear blocks by link density, length and density of stop words. Short blocks say too little about
themselves; the second pass decides them by the nearest decided blocks above and below.

Elements and names are hints. Menus, footers, adverts and readers' comments are not main text; an
article inside them is when the page has no other. In a sidebar or form only headings and what reads
like text can be. An ``article`` or ``main`` keeps its blocks from being decided by neighbours outside it,
but does not replace the rules.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import bound_batches

LONG = 70  # characters from which a block speaks for itself
MANY_STOP_WORDS = 0.2
KNOWN_STOP_WORDS = 0.1  # a page with a smaller share of them is in another language
MANY_LINKS = 0.5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it its not of on or that the this to was we were which will with you
aber als am auch auf aus bei das dem den der des die ein eine einer es für hat ich im ist mit nicht sich sie sind und von war wie zu
au aux avec ce ces cette dans de des du elle en est et il je la le les mais ne nous ou par pas plus pour que qui sa se son sur un une
al como con del el ella era esta este fue ha las lo los más no para pero por se sin su sus una y ya
""".split())

# Elements whose whole content is not text of the page.
UNSEEN = "script|style|noscript|template|title|textarea|select|iframe|svg|math|object|canvas"
BLOCK_TAGS = frozenset("""
address article aside blockquote body button center dd details dialog dir div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul
""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LISTED_TAGS = frozenset("li dt dd td th pre blockquote figcaption".split())  # short by nature, part of the text around them
FRAME_TAGS = frozenset("nav footer aside menu dialog button".split())
# Whole names (class, id or role) of what others wrote or what asks the reader for something. It may read like text.
FOREIGN_NAMES = re.compile(
    r"(?:google-?)?(?:ads?|advert|advertisement|sponsor(?:ed)?|promo(?:tion)?)(?:[_-]?(?:box|banner|slot|container|wrapper|unit|content))?"
    r"|(?:cookies?|consent|gdpr)(?:[_-]?(?:banner|notice|consent|bar|popup|message))?|popup|modal|newsletter(?:[_-]?(?:signup|form|box))?|subscribe"
    r"|(?:post-|reader-|user-)?comments?(?:[_-]?(?:list|area|section|body|content|form|thread|wrapper))?|replies|disqus(?:_thread)?"
    r"|(?:related|recommended)(?:[_-]?(?:posts?|articles?|stories|links|content|items))?"
    r"|navigation|contentinfo|complementary|dialog|alertdialog|breadcrumbs?|nav(?:bar)?|menu(?:bar)?", re.I)
# Whole names of places around the text, which now and then hold some of it.
PLACE_NAMES = re.compile(r"(?:site|page)?[_-]?(?:header|footer|sidebar|banner)|masthead|aside|notice|alert|share|social|widget|toolbar|login|search", re.I)
HEADING = re.compile("h[1-6]")
WORD = re.compile(r"[^\W\d_]+")
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.I | re.S)


# A sentence, or a row of a table written as text, ends here.
SENTENCE_END = re.compile(r"[.!?:;|\u2026\u3002\uff01\uff1f][^\w|]*$|[^\W\d_]{5}[.!?]\s")


@dataclass(frozen=True)
class Place:
    """What the open elements say about the text in them."""

    framed: bool = False  # in a menu, footer, advert and the like
    beside: bool = False  # in a form or an element named like a place around the text
    nested: bool = False  # in an article that is itself framed
    article: int = 0  # number of the article or main element, 0 outside
    listed: bool = False

    def inside(self, name: str, attributes: str, number: int) -> Place:
        """The place within an element opened here; ``number`` is its own if it is an article."""
        names, roles = [], []
        for kind, *values in NAMES.findall(attributes):
            # Ids inside an article, and of headings and sections anywhere, are mostly made from headings.
            if kind.lower() != "id" or not (self.article or name == "section" or HEADING.fullmatch(name)):
                names += "".join(values).split()
            if kind.lower() == "role":
                roles += "".join(values).lower().split()
        if name in ("html", "body"):
            return self
        foreign = any(FOREIGN_NAMES.fullmatch(n) for n in names)
        if name in ("article", "main") or "main" in roles or "article" in roles:
            return Place(framed=foreign, nested=self.nested or self.framed, article=self.article or number)
        framed = self.framed or foreign or name in FRAME_TAGS or (name == "header" and not self.article)
        beside = self.beside or name == "form" or any(PLACE_NAMES.fullmatch(n) for n in names)
        return Place(framed, beside, self.nested, self.article, self.listed or name in LISTED_TAGS)


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    place: Place
    heading: bool

    def outside(self) -> bool:
        return self.place.framed or self.linked > MANY_LINKS * len(self.text)

    def stop_words(self) -> tuple[int, int]:
        """Stop words and all words."""
        words = WORD.findall(self.text.lower())
        return sum(w in STOP_WORDS for w in words), len(words)


def first_pass(every: list[Block]) -> list[bool | None]:
    """True for main text, False for the rest of the page, None when a block does not say enough."""
    counts = {i: b.stop_words() for i, b in enumerate(every) if not b.outside() and not b.heading and len(b.text) >= LONG}
    known = sum(c[0] for c in counts.values()) >= KNOWN_STOP_WORDS * sum(c[1] for c in counts.values())
    tagged = any(every[i].place.article for i in counts)
    labels: list[bool | None] = []
    for i, block in enumerate(every):
        place = block.place
        if block.outside():
            labels.append(False)
        elif i not in counts:
            labels.append(False if place.beside and not block.heading else None)
        elif not known:
            # Without stop words to go by, length and the article element have to do.
            labels.append(not place.beside and bool(place.article or not tagged))
        elif counts[i][0] >= MANY_STOP_WORDS * counts[i][1]:
            labels.append(True)
        else:
            labels.append(False if place.beside else None)
    if any(label and not b.place.nested for b, label in zip(every, labels)):
        labels = [False if b.place.nested else label for b, label in zip(every, labels)]
    return labels


def second_pass(every: list[Block], labels: list[bool | None]) -> list[bool]:
    """Decide what the first pass left open by the nearest decided blocks above and below.

    Lists and sentences next to the text belong to it; bylines, dates and prompts only between parts of
    it. These and headings are looked at after the sentences and do not decide each other.
    """
    loose = [not (b.heading or b.place.listed or (b.place.article and len(b.text) >= LONG) or SENTENCE_END.search(b.text)) for b in every]
    for now in ([not b.heading and not free for b, free in zip(every, loose)], [True] * len(every)):
        above, below = _nearest(every, labels, range(len(every))), _nearest(every, labels, range(len(every) - 1, -1, -1))
        for i in [i for i, label in enumerate(labels) if label is None and now[i]]:
            up, down = above[i], below[i]
            if up is None and down is None:
                labels[i] = True
            elif every[i].heading:
                labels[i] = up if down is None else down
            else:
                labels[i] = bool(up and down if loose[i] else up or down)
    return [bool(label) for label in labels]


def _nearest(every: list[Block], labels: list[bool | None], order: range) -> list[bool | None]:
    """For each block the last decided label before it in this order. Blocks of an article see only
    those of the same article."""
    found: list[bool | None] = [None] * len(every)
    last: dict[int, bool] = {}
    for i in order:
        article, label = every[i].place.article, labels[i]
        found[i] = last.get(article)
        if label is not None:
            last[article] = last[0] = label
    return found


def blocks(page: str) -> list[Block]:
    found: list[Block] = []
    parts: list[str] = []
    opened: list[tuple[str, Place]] = []
    state = {"linked": 0, "link": False}

    def close(heading: bool = False) -> None:
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, state["linked"], opened[-1][1] if opened else Place(), heading))
        parts.clear()
        state["linked"] = 0

    def add(raw: str) -> None:
        if raw:
            text = html.unescape(raw)
            parts.append(text)
            if state["link"]:
                state["linked"] += len(text.strip())

    at = 0
    for token in TOKEN.finditer(page):
        add(page[at: token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name == "a":
            state["link"] = not token[2]
        elif name == "br":
            parts.append(" ")
        if name not in BLOCK_TAGS and name not in ("span", "ins"):
            continue
        if name in BLOCK_TAGS:
            close(heading=bool(token[2] and HEADING.fullmatch(name)))
            state["link"] = False
        if name in VOID_TAGS:
            continue
        if token[2]:
            for k in range(len(opened) - 1, -1, -1):
                if opened[k][0] == name:
                    del opened[k:]
                    break
            continue
        if name in ("p", "li") and opened and opened[-1][0] == name:
            opened.pop()  # its end tag may be left out
        around = opened[-1][1] if opened else Place()
        opened.append((name, around.inside(name, token[4], token.start() + 1)))
    add(page[at:])
    close()
    return found


def main_text(page: str | None) -> str:
    """Main text of a page, its blocks joined by an empty line; empty for null or when there is none."""
    every = blocks(page or "")
    return "\n\n".join(b.text for b, kept in zip(every, second_pass(every, first_pass(every))) if kept)


def extracted_pages(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text, n_chars)``, one row per row of ``pages``; null pages have an empty text."""
    bound_batches(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in column], pa.string())

    found = pages.select(id_col, url_col, extract(F.col(html_col)).alias("text"))
    return found.select(id_col, url_col, "text", F.char_length("text").cast("long").alias("n_chars"))
