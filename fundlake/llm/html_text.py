"""Main text of web pages, found by the template that the pages of a host share.

Tags that occur equally often on every page of a host have the same vector of
counts and form a class. A class is valid if enough pages have it and its tags
come in the same order in each of their rounds on every page. The elements of the
valid classes, nested as the pages nest them, are the template; each of them is a
slot that the pages fill with text.

How the text of a slot varies over the pages tells what it is. Text that most
different pages repeat in the same slot is the template's own, and a slot of links
that repeat is a menu. The article is where the rest lies: an article or main
element that holds most of it, or else the innermost slot that holds nearly all of
it. Names of tags and classes are hints: a word inside a longer name, such as
``related-work``, counts only for elements of the template.

Pages are dealt into blocks of one host with about ``BLOCK_PAGES`` pages and no more
than about ``BLOCK_CHARS`` characters, so a host that holds a third of all pages is
many small tasks. Where a block has a single page, nothing repeats and the hints decide.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import stored, unused_name, whole_text

BLOCK_PAGES = 64
BLOCK_CHARS = 32_000_000
# Pages that must have a class of tags, or repeat a text, before it can be the template's.
MIN_PAGES = 3
# The share of the varying text that makes an inner slot the article.
NEARLY_ALL = 0.9

# Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "textarea", "select", "option", "button"}
# Elements around the article, not part of it.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
# The same by words in a class, id or role.
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "footer", "header", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo",
    "promotion", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
MAIN = {"article", "main"}
# Elements that can hold a whole article.
HOLDERS = {"html", "body", "div", "section", "center", "table", "tbody", "tr", "td", *MAIN}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small",
    "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# A start tag that ends an open element of the same kind.
CLOSES_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

# Unclosed comments, tags and attribute values run to the end of the page, as in browsers, so no text is scanned twice.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe)\b[^>]*+(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


def tokenize(html: str) -> list[tuple[str, str]]:
    """(tag, text after it) in page order; a tag is its name with class, id and role, a closing one begins with a slash."""
    out, at, tag = [], 0, ""
    for m in _TOKEN.finditer(html):
        out.append((tag, html[at : m.start()]))
        at, tag = m.end(), ""
        if m[3]:
            names = " ".join(a or b or c for a, b, c in _NAMED.findall(m[4])) if m[4] and not m[2] else ""
            tag = f"{m[2]}{m[3]} {names}".strip().lower()
    out.append((tag, html[at:]))
    return out


def deduce_template(pages: list[list[tuple[str, str]]]) -> set[str]:
    """The tags of all valid classes over the pages."""
    counts = [Counter(tag for tag, _ in page if tag) for page in pages]
    vectors = defaultdict(list)
    for at, count in enumerate(counts):
        for tag, n in count.items():
            vectors[tag].append((at, n))
    class_of = {tag: tuple(v) for tag, v in vectors.items() if len(v) >= min(MIN_PAGES, len(pages))}
    classes, turns = defaultdict(set), defaultdict(list)
    for tag, vector in class_of.items():
        classes[vector].add(tag)
    for page in pages:
        seen = defaultdict(list)
        for tag, _ in page:
            if tag in class_of:
                seen[class_of[tag]].append(tag)
        for vector, tags in seen.items():
            turns[vector].append(tags)

    def ordered(members: set[str], sequences: list[list[str]]) -> bool:
        """Whether every round of the class, on every page, has the same order of tags."""
        first = sequences[0][: len(members)]
        return set(first) == members and all(tags == first * (len(tags) // len(first)) for tags in sequences)

    template = set()
    for vector, members in classes.items():
        if ordered(members, turns[vector]):
            template |= members
            continue
        # Tags of different parts can share a vector by chance: an element is then judged by its own pair of tags.
        of_name = defaultdict(set)
        for tag in members:
            of_name[tag.removeprefix("/").partition(" ")[0]].add(tag)
        by_name = [defaultdict(list) for _ in turns[vector]]
        for found, tags in zip(by_name, turns[vector], strict=True):
            for tag in tags:
                found[tag.removeprefix("/").partition(" ")[0]].append(tag)
        for name, pair in of_name.items():
            if ordered(pair, [found[name] for found in by_name]):
                template |= pair
    return template


@dataclass(eq=False, slots=True)
class Slot:
    """An element of the template inside its parent; the numbers are characters over all different pages."""

    tag: str = ""
    parent: Slot | None = None
    inner: dict[str, Slot] = field(default_factory=dict)
    all: int = 0
    own_links: int = 0  # links that the template repeats
    varying: int = 0  # neither repeated nor linked
    titles: int = 0  # varying text of the highest headings
    on_pages: int = 0  # varying text of the pages that have this slot
    article: bool = False
    menu: bool = False

    @property
    def name(self) -> str:
        return self.tag.partition(" ")[0]


@dataclass(eq=False, slots=True)
class Piece:
    """A piece of text: its slot, whether it starts a block, and what it lies in."""

    slot: Slot
    starts: bool
    text: str
    linked: bool
    title: bool


def _is_aside(tag: str, in_template: bool) -> bool:
    name, _, names = tag.partition(" ")
    if name in ASIDE or name in SILENT:
        return True
    if not names or name in ("body", "html", *MAIN):
        return False
    return not ASIDE_WORDS.isdisjoint(names.split()) or in_template and not ASIDE_WORDS.isdisjoint(_WORD.findall(names))


def fill_slots(page: list[tuple[str, str]], template: set[str], root: Slot, slots: list[Slot]) -> list[Piece]:
    """The page's text outside menus, notices and the like; new slots are added to the tree and to ``slots``."""
    # Open elements: name, whether it belongs to the template, slot, and whether it is aside, a link, a title.
    stack = [("", True, root, False, False, False)]
    opened: Counter[str] = Counter()
    pieces, starts = [], True
    for tag, text in page:
        name = tag.removeprefix("/").partition(" ")[0]
        starts = starts or bool(tag) and name not in INLINE
        if tag.startswith("/"):
            # A closing tag reaches past open elements of the page's own, not past ones of the template.
            at = len(stack) - 1 if opened[name] else 0
            while at and stack[at][0] != name:
                at = 0 if stack[at][1] and name in INLINE | CLOSES_ITSELF else at - 1
            if at:
                opened.subtract(e[0] for e in stack[at:])
                del stack[at:]
        elif tag and name not in VOID:
            if name in CLOSES_ITSELF:
                while stack[-1][0] in INLINE or stack[-1][0] == name:
                    closed = stack.pop()[0]
                    opened[closed] -= 1
                    if closed == name:
                        break
            _, _, slot, aside, linked, title = stack[-1]
            of_template = tag in template
            if of_template and name not in INLINE and not aside:
                if tag not in slot.inner:
                    slot.inner[tag] = Slot(tag, slot)
                    slots.append(slot.inner[tag])
                slot = slot.inner[tag]
            stack.append((name, of_template, slot, aside or _is_aside(tag, of_template), linked or name == "a", title or name == "h1"))
            opened[name] += 1
        if text and not text.isspace():
            _, _, slot, aside, linked, title = stack[-1]
            if not aside:
                pieces.append(Piece(slot, starts, text, linked, title))
            starts = aside
    return pieces


def _judge_slots(slots: list[Slot], pages: list[list[Piece]], repeated: set[tuple[Slot, str]]) -> None:
    """Count how the text of each slot varies over the pages, and mark articles and menus; inner slots follow outer ones."""
    for page in pages:
        varying, seen = 0, set()
        for piece in page:
            slot, n = piece.slot, len(piece.text)
            fixed = (slot, piece.text.strip()) in repeated
            slot.all += n
            slot.own_links += n * (fixed and piece.linked)
            if not fixed and not piece.linked:
                slot.varying += n
                slot.titles += n * piece.title
                varying += n
            while slot and slot not in seen:
                seen.add(slot)
                slot = slot.parent
        for slot in seen:
            slot.on_pages += varying
    for slot in reversed(slots[1:]):
        for count in ("all", "own_links", "varying", "titles"):
            setattr(slot.parent, count, getattr(slot.parent, count) + getattr(slot, count))
    for slot in slots[1:]:
        slot.menu = slot.parent.menu or 2 * slot.own_links > slot.all
        # Where most of the text lies elsewhere, an article element is a teaser.
        slot.article = slot.parent.article or slot.name in MAIN and 2 * slot.varying >= slot.on_pages


def _innermost(root: Slot) -> Slot:
    """The innermost slot with nearly all varying text and all titles."""
    at = root
    while inner := [s for s in at.inner.values() if s.name in HOLDERS]:
        best = max(inner, key=lambda s: s.varying)
        if not best.varying or best.varying < NEARLY_ALL * at.varying or best.titles < at.titles:
            break
        at = best
    return at


def extract_block(pages: list[str]) -> list[str]:
    """The main text of each page; the pages share a host."""
    tokens = [tokenize(p) for p in pages]
    # Copies of an article count as one page: they share their longest piece of text.
    longest = [max((text for tag, text in page if tag.partition(" ")[0] not in SILENT), key=len) for page in tokens]
    different = list({text: at for at, text in enumerate(longest)}.values())
    template = deduce_template([tokens[at] for at in different])
    root = Slot()
    slots = [root]
    placed = [fill_slots(t, template, root, slots) for t in tokens]
    often = Counter(key for at in different for key in {(p.slot, p.text.strip()) for p in placed[at]})
    repeated = {key for key, n in often.items() if n >= max(MIN_PAGES, len(different) / 2)}
    _judge_slots(slots, [placed[at] for at in different], repeated)

    inside = {_innermost(root)}
    for slot in slots[1:]:
        if slot.parent in inside and not (slot.name in MAIN and not slot.article):
            inside.add(slot)
    return [_joined(page, inside, repeated) for page in placed]


def _joined(page: list[Piece], inside: set[Slot], repeated: set[tuple[Slot, str]]) -> str:
    """The page's text in article elements, or else in the slots ``inside``, or else in all, without what the template repeats."""
    if any(p.slot.article for p in page):
        # Articles may quote each other, so only menus go.
        kept = [p.slot.article and not p.slot.menu for p in page]
    else:
        own = [(p.slot, p.text.strip()) not in repeated for p in page]
        kept = [o and p.slot in inside for o, p in zip(own, page, strict=True)]
        kept = kept if any(kept) else own
    blocks: list[list[str]] = []
    for piece, keep in zip(page, kept, strict=True):
        if piece.starts or not blocks or not keep:
            blocks.append([])
        if keep:
            blocks[-1].append(piece.text)
    clean = (_SPACE.sub(" ", unescape("".join(b))).strip() for b in blocks)
    return " ".join(b for b in clean if b)


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with the html column replaced by ``main_text``.

    Blocks of text are joined by one space in page order, with character
    references decoded and white space folded. A null or empty page gives an
    empty text. Pages with a null url form one host. A column already called
    ``main_text`` is replaced.
    """
    kept = [c for c in pages.columns if c != html and c.lower() != "main_text"]
    body, host, block = (unused_name(pages, n) for n in ("body_", "host_", "block_"))
    site = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1), F.lit("")))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_PAGES, F.sum(F.length(whole_text(F.col(html)))) / BLOCK_CHARS))
    sizes = stored(pages.groupBy(site.alias(host)).agg(blocks.alias(block)), "host-blocks")
    source = pages.select(*[F.col(f"`{c}`") for c in kept], whole_text(F.col(html)).alias(body), site.alias(host))
    dealt = source.join(sizes, host).withColumn(block, F.pmod(F.xxhash64(body, *[F.col(f"`{c}`") for c in kept]), F.col(block)))
    schema = pages.select(*[F.col(f"`{c}`") for c in kept]).withColumn("main_text", F.lit("")).schema

    def run(group: pa.Table) -> pa.Table:
        texts = extract_block(group.column(body).to_pylist())
        return group.select(kept).append_column("main_text", pa.array(texts, pa.string()))

    return dealt.groupBy(host, block).applyInArrow(run, schema)
