"""Main text of web pages by tag-path ratios.

A page is cut into blocks of text, each with its root-to-leaf path of block
elements.  Text length and punctuation are summed per path, taken as ratios per
block, smoothed over neighbouring paths and fused into one score, in which an
article or main element is one more signal.  Paths that score like running text
are the page's content.  If all of them lie in article elements, the element that
holds most of their score is the article; else it is the innermost element beside
which there is no content.  Short blocks in the article stay.  Elements that are
page furniture by their tag, role or class do not count, unless the page's text
lies in them: layouts often name a frame around the whole page after its menu or
sidebar, or put the page into one form.  Headings in an article's own header are
part of the article.

The time grows in proportion to a page, also if its tags or quotes are never closed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payforge.llm.corpus import read_table

_TAG = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*))")
#: The rest of a tag, with > in quotes as part of a value.
_REST = re.compile(r"""((?:[^>"']++|"[^"]*"|'[^']*')*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
#: Class names that say what an element has or lacks, not what it is.
_STATE = re.compile(r"(?:has|with|without|no|is)[-_]", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?、。，！？]")

#: Elements inside a line of text; they neither end a block nor show in paths.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr img picture".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
RAW = set("script style title textarea template iframe noscript xmp svg math object audio video canvas".split())
#: Elements that hold page furniture.
FURNITURE = set("nav header footer aside form menu dialog button select fieldset head".split())
#: Those that a page's text can lie in, as a form around the whole page.
FRAMES = set("form fieldset".split())
#: Those that text can lie in if there is none elsewhere.
ASIDES = set("aside dialog".split())
FURNITURE_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
#: Words in a class or id that mark page furniture, adverts, notices and reader comments.
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion nav navbar navigation"
    " menu breadcrumb breadcrumbs sidebar sidebars widget widgets footer header masthead comment comments commentlist respond"
    " replies disqus cookie cookies consent gdpr notice notices notification alert popup modal overlay newsletter"
    " subscribe subscription signup login share sharing social related recommended recommendations pagination pager"
    " copyright toolbar skip".split()
)
#: Those of them that mark readers' comments, which can be longer than the article.
COMMENT_WORDS = set("comment comments commentlist respond replies disqus".split())
#: Words in a class or id that say where or how an element stands, not what it is.
LAYOUT_WORDS = set(
    "left right top bottom center main primary secondary site page global inner outer wrapper wrap container content body box"
    " area block section list item items link links button buttons bar form slot unit div row col column group panel posts post"
    " articles article stories title text meta open closed active visible fixed sticky small large mobile desktop".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
CONTAINERS = set("html body div section article main center table tbody tr td".split())
#: A start tag closes an open element of these that it cannot lie in.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BARRIERS = {"ul", "ol", "dl", "table", "article", "section", "div", "body"}

#: Containers that can hold page furniture beside the paragraphs of an article.
SECTIONS = {"div", "section", "center"}

#: Share of an element's score that one child must hold for an explicit article to lie in that child.
MAJORITY = 0.6
#: Score of a common paragraph: 200 characters with 3 punctuation marks.
PARAGRAPH = 800
#: Running text scores at least this fraction of the page's best path, or of a common paragraph if that is less.
RUNNING_TEXT = 0.2
#: How much more text in an article or main element counts when the page's text is sought in furniture.
ARTICLE_WEIGHT = 1e6
#: How much less a path outside scores if the page has an article or main element.
OUTSIDE_ARTICLE = 1e-3
#: Elements nested deeper than this count as part of the one around them; browsers do so from 512.
DEPTH = 100


#: How firmly an element is page furniture: text counts in a FRAME if it is most of the page's, in an ASIDE if
#: there is none elsewhere, and in FIRM furniture only if that holds the page's article element.
FRAME, ASIDE, FIRM = 1, 2, 3


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    #: The elements of the path, by their number in the page.
    elements: tuple[int, ...]
    #: The furniture elements around it, by their number in the page.
    furniture: tuple[int, ...]


def _named_furniture(values: dict[str, str]) -> int:
    """How firmly the class and id say that an element is page furniture, 0 if they do not.

    The last word of a class says what an element is.  An id can also be made
    from a heading, such as related-work, so all its words have to say it.
    """
    found = 0
    for kind in ("class", "id"):
        for name in values.get(kind, "").split():
            if _STATE.match(name):
                continue
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
            whole = "".join(words)  # sideBar is a sidebar
            telling = [whole] if whole in FURNITURE_WORDS else [w for w in words if w not in LAYOUT_WORDS]
            if telling and FURNITURE_WORDS.issuperset(telling if kind == "id" else telling[-1:]):
                found = max(found, ASIDE if COMMENT_WORDS & set(telling) else FRAME)
    return found


def _furniture(tag: str, attributes: str, in_article: bool = False) -> tuple[int, str]:
    """How firmly an element is page furniture, 0 if it is none, and its name in paths.

    An article is furniture only within another one, where readers' comments
    are often marked up as articles.
    """
    if tag in ("html", "body", "main") or tag == "article" and not in_article:
        return 0, tag
    furniture = 0
    if tag in FURNITURE:
        furniture = FRAME if tag in FRAMES else ASIDE if tag in ASIDES else FIRM
    if furniture == FIRM or "=" not in attributes and "hidden" not in attributes:
        return furniture, tag
    values = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)}
    names = " ".join((values.get("class", ""), values.get("id", ""))).strip()
    if "hidden" in values or values.get("role", "").lower() in FURNITURE_ROLES:
        furniture = max(furniture, FRAME if values.get("role", "").lower() == "form" and "hidden" not in values else ASIDE)
    if not re.fullmatch("h[1-6]", tag):
        furniture = max(furniture, _named_furniture(values))
    return furniture, f"{tag}.{names}" if names and tag in CONTAINERS else tag


def _in_article(block: Block) -> bool:
    return "article" in block.path or "main" in block.path


def _outside_furniture(blocks: list[Block], firmness: list[int], has_article: bool) -> list[Block]:
    """The blocks that no page furniture holds, where elements around most of the page's text are none.

    Text in an article element counts for more than any other.  If the page
    has one outside furniture (`has_article`), no other text is looked for.
    """
    if not firmness:
        return blocks
    weights = [len(b.text) * (1 + len(_PUNCTUATION.findall(b.text))) * (ARTICLE_WEIGHT if _in_article(b) else not has_article) for b in blocks]
    # An article element in a menu is the page's, as of a menu that is not closed; one in an aside is a teaser or comment.
    own = not has_article and any("main" in b.path or "article" in b.path and ASIDE not in (firmness[k] for k in b.furniture) for b in blocks)
    kept: list[Block] = []
    for allowed in (FRAME, ASIDE, FIRM):
        held: dict = defaultdict(float)
        total = 0.0
        for block, weight in zip(blocks, weights):
            if all(firmness[k] <= allowed for k in block.furniture) and (allowed < FIRM or _in_article(block)):
                total += weight
                for k in block.furniture:
                    held[k] += weight
        kept = [b for b in blocks if all(held[k] > total / 2 for k in b.furniture)]
        if any(map(_in_article, kept)) or kept and not own:
            break
    return kept


def _tags(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes an element, lower-case name and attributes of each tag; comments have no name.

    The caller can send a position to go on from.  A tag with a quote that is
    never closed ends at its first >.  Looking for the ends of such quotes may take
    a few passes over the page in all; after that, quotes are not looked at.
    """
    at, passes, last = 0, 4 * len(html), html.rfind(">")
    while m := _TAG.search(html, at):
        if m[0] == "<!--":
            close = html.find("-->", m.end())
            at, found = (close + 3 if close >= 0 else len(html)), ("", "")
        elif last < m.end():  # no tag ends after this, so only an open comment can follow
            at = html.find("<!--", m.end())
            if at < 0:
                return
            continue
        else:
            rest = _REST.match(html, m.end()) if m[2] and passes > 0 else None
            if m[2] and not rest:
                passes -= len(html) - m.end()
            close = rest.end() - 1 if rest else html.find(">", m.end())
            at, found = close + 1, ((m[2] or "").lower(), html[m.end() : close])
        at = (yield m.start(), at, bool(m[1]), *found) or at


def text_blocks(html: str) -> list[Block]:
    """The page's blocks of text outside page furniture, in order, each with its path."""
    blocks: list[Block] = []
    names: list[str] = []
    tags: list[str] = []
    numbers: list[int] = []
    opened = 0
    firmness: list[int] = []  # of each furniture element
    around: list[tuple[int, int]] = []  # depth and number of the open ones
    article_headers: set[int] = set()  # furniture elements that are an article's own header
    open_: dict[str, int] = defaultdict(int)  # open elements by tag
    has_article = False
    pieces: list[str] = []

    def end_block() -> None:
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                titled = bool(article_headers) and any(open_[h] for h in HEADINGS)
                furniture = tuple(k for _, k in around[:DEPTH] if not (titled and k in article_headers))
                block = Block(tuple(names[:DEPTH]), text, tuple(numbers[:DEPTH]), furniture)
                if blocks and blocks[-1][2:] == block[2:]:  # share long paths
                    block = blocks[-1]._replace(text=text)
                blocks.append(block)
            pieces.clear()

    def close(depth: int) -> None:
        end_block()
        for tag in tags[depth:]:
            open_[tag] -= 1
        del tags[depth:], names[depth:], numbers[depth:]
        while around and around[-1][0] > depth:
            around.pop()

    found, at, skip = _tags(html), 0, None
    while True:
        try:
            start, end, ending, tag, attributes = found.send(skip)
        except StopIteration:
            break
        pieces.append(html[at:start])
        at, skip = end, None
        if not tag:
            continue
        if tag in RAW:
            if not ending and not attributes.endswith("/"):
                closing = re.compile(rf"</{re.escape(tag)}\b", re.I).search(html, at)
                at = skip = html.find(">", closing.end()) + 1 or len(html) if closing else len(html)
            continue
        if tag == "br":
            pieces.append(" ")
        if tag in VOID or tag in INLINE:
            if tag == "hr":
                end_block()
            if tag != "span" or ending or not _furniture(tag, attributes)[0]:
                continue
        if ending:
            if open_[tag]:
                close(next(depth for depth in range(len(tags) - 1, -1, -1) if tags[depth] == tag))
            else:
                end_block()
            continue
        end_block()
        shut = CLOSES.get(tag, set())
        for depth in range(len(tags) - 1, -1, -1) if open_["p"] or any(open_[t] for t in shut) else ():
            if tags[depth] == "p" or tags[depth] in shut:
                close(depth)
            elif tags[depth] in BARRIERS:
                break
        furniture, name = _furniture(tag, attributes, open_["article"] > 0)
        if furniture and name.lower().endswith("header") and (open_["article"] or open_["main"]):
            article_headers.add(len(firmness))
        tags.append(tag)
        open_[tag] += 1
        names.append(name)
        numbers.append(opened)
        opened += 1
        if furniture:
            around.append((len(tags), len(firmness)))
            firmness.append(furniture)
        elif tag in ("article", "main") and not around:
            has_article = True
    pieces.append(html[at:])
    end_block()
    return _outside_furniture(blocks, firmness, has_article)


def path_scores(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    """Text length and punctuation per block of each path, smoothed over neighbouring paths and fused.

    Smoothing lifts a path to the lower of its two neighbours: a short one between
    paths of running text belongs to them, while a menu beside a long text gains nothing.
    """
    length: dict = defaultdict(int)
    marks: dict = defaultdict(int)
    count: dict = defaultdict(int)
    for block in blocks:
        length[block.path] += len(block.text)
        marks[block.path] += len(_PUNCTUATION.findall(block.text))
        count[block.path] += 1
    inside = {p: "article" in p or "main" in p for p in count}
    explicit = any(inside.values())

    def smoothed(total: dict) -> list[float]:
        ratio = [0.0, *(total[p] / count[p] for p in count), 0.0]
        return [max(b, min(a, c)) for a, b, c in zip(ratio, ratio[1:], ratio[2:])]

    return {
        path: chars * (1 + punctuation) * (OUTSIDE_ARTICLE if explicit and not inside[path] else 1)
        for path, chars, punctuation in zip(count, smoothed(length), smoothed(marks))
    }


def _most_of(mass: dict[tuple[str, ...], float]) -> tuple[str, ...]:
    """Path of the outermost article or main element that most of the mass lies in, or of what is above several of them."""
    root: tuple[str, ...] = ()
    while not root or root[-1] not in ("article", "main"):
        inner: dict = defaultdict(float)
        for path, share in mass.items():
            for name in path[len(root) : len(root) + 1]:
                inner[name] += share
        best = max(inner, key=inner.__getitem__, default=None)
        if best is None or inner[best] < MAJORITY * sum(mass.values()):
            break
        mass = {p: share for p, share in mass.items() if p[len(root) : len(root) + 1] == (best,)}
        root += (best,)
    return root


def _article_element(blocks: list[Block], content: dict[tuple[str, ...], float]) -> list[Block]:
    """The blocks of the article element that most of the content's score lies in."""
    mass: dict = defaultdict(float)
    for block in blocks:
        if block.path in content:
            mass[block.path] += content[block.path] * len(block.text)
    root = _most_of(mass)
    return [b for b in blocks if b.path[: len(root)] == root and _in_article(b)]


def _titles(above: list[Block]) -> list[Block]:
    """Of the blocks above an article, the main headings and the headings right above it."""
    titles, near = [], True
    for block in reversed(above):
        heading = next((x for x in reversed(block.path) if re.fullmatch("h[1-6]", x)), None)
        near = near and heading is not None
        if near or heading == "h1":
            titles.append(block)
    return titles[::-1]


def _running_text(blocks: list[Block], content: dict[tuple[str, ...], float]) -> list[Block]:
    """The article of a page whose content does not lie in article elements.

    The search steps into an element if there is no content beside it.  Where it ends, all from the first to the last child with
    content is kept, and before and after these the blocks that are no sections
    of their own, if the paragraphs lie among them.
    """
    titles: list[Block] = []
    depth = 0
    while True:
        children = [list(c) for _, c in groupby(blocks, lambda b: b.elements[depth : depth + 1])]
        tags = ["".join(c[0].path[depth : depth + 1]).partition(".")[0] for c in children]
        running = [i for i, c in enumerate(children) if any(b.path in content for b in c)]
        if len(running) != 1 or tags[running[0]] not in CONTAINERS:
            break
        titles += _titles([b for c in children[: running[0]] for b in c])
        blocks = children[running[0]]
        depth += 1
    if not running:
        return blocks
    first, last = running[0], running[-1]
    paragraphs = any(tags[i] not in SECTIONS for i in running)
    kept = [first <= i <= last or paragraphs and tag not in SECTIONS for i, tag in enumerate(tags)]
    start = kept.index(True)
    return titles + _titles([b for c in children[:start] for b in c]) + [b for c, k in zip(children[start:], kept[start:]) if k for b in c]


def main_text(html: str | None) -> str:
    """The page's article as blocks joined by line ends; empty for null or a page without text."""
    blocks = text_blocks(html or "")
    scores = path_scores(blocks)
    least = RUNNING_TEXT * min(PARAGRAPH, max(scores.values(), default=0.0))
    content = {path: score for path, score in scores.items() if score >= least}
    explicit = content and all("article" in path or "main" in path for path in content)
    article = (_article_element if explicit else _running_text)(blocks, content)
    return "\n".join(b.text for b in article)


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """`pages` with text and n_chars added (replacing columns of these names).

    White space inside a block becomes one space; character references are
    decoded.  Null, empty and text-free pages have an empty text.
    """

    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None).astype(object)

    return pages.withColumn("text", extracted(html)).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return with_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
