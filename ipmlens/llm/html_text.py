"""Main text of web pages, chosen by tag-path ratios.

Blocks of text that hang under the same chain of tags usually play the same
part in a page: paragraphs of an article share one path, menu items another. For every
path the page's text length and punctuation are divided by its number of
blocks. Both ratios are smoothed along the path, so a short heading or
list gains from the article around it, then fused into one score; paths that
reach a share of the best score are content, and with them all that the same ``article`` or ``main`` element
holds. Elements that announce
what they are (navigation, forms, adverts, comments) do not compete, unless the page's
article or most of its text is inside: names such as ``content-sidebar-wrap`` and
forms around a whole page say little about the text in them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A path is content when its score reaches this share of the page's best.
CONTENT_SHARE = 0.1
#: What each step up the path adds to a smoothed ratio, and the least that steps out of lists and tables leave.
STEP_WEIGHT = 0.5
NESTED_WEIGHT = 0.25
#: Weight of text outside the element that the page marks as its article, and of text in named furniture.
OUTSIDE_WEIGHT = 0.05

ARTICLE_TAGS = frozenset("article main".split())
#: Elements without readable article text.
SKIPPED_TAGS = frozenset(
    "aside button canvas datalist dialog footer head header iframe menu nav noscript object "
    "script select style svg template textarea".split())
#: Tags that arrange text; however deep they are nested, it belongs to what is around them.
NESTING_TAGS = frozenset("blockquote dd dl dt li ol table tbody td tfoot th thead tr ul".split())
#: Words of a class, id or role that mark page furniture.
SKIPPED_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo promoted promotion related replies reply search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that add nothing to a name of furniture, and those after which a name tells what an element has.
STRUCTURE_WORDS = frozenset("area body box container item list section wrap wrapper".split())
STATE_WORDS = frozenset("has no with without".split())
_FURNITURE_NAMES = SKIPPED_WORDS | STRUCTURE_WORDS
#: Tags inside a line of text; they neither end a block nor count in a path.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose text is not markup.
RAW_TAGS = frozenset("script style textarea title noscript iframe".split())
#: An opening tag ends the open elements named here, up to the nearest other one.
ENDS_OPEN = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
             "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|"""
                  r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
_NAMING = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.I)
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW_TAGS}
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：]")


def _furniture(tag: str, attributes: str) -> str:
    """``always`` or ``named`` furniture, ``maybe`` (a form, or one word of a longer name), or nothing."""
    if tag in SKIPPED_TAGS:
        return "always"
    found = "maybe" if tag == "form" else ""
    for name in " ".join("".join(x) for x in _NAMING.findall(attributes)).lower().split() if attributes else ():
        words = re.findall(r"[a-z]+", name)
        if SKIPPED_WORDS.isdisjoint(words) or words[0] in STATE_WORDS:
            continue
        if _FURNITURE_NAMES.issuperset(words):
            return "named"
        found = "maybe"
    return found


def _all_blocks(html: str) -> Iterator[tuple[tuple[str, ...], str, tuple[tuple[int, int], ...]]]:
    """Blocks in page order: tag path, text on one line, and the possible furniture around it.

    Furniture is given as the place of its tag in the page and its depth in the path. Named
    furniture has a path of its own (``div*``).
    """
    path: list[str] = []
    labels: list[str] = []
    skipping: list[bool] = []  # for each open element: inside what is always furniture
    around: list[tuple[tuple[int, int], ...]] = []
    parts: list[str] = []
    at, hidden, nested = 0, None, 0  # hidden: an inline element that is furniture; nested: those like it inside

    def block() -> Iterator[tuple[tuple[str, ...], str, tuple[tuple[int, int], ...]]]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield tuple(labels), text, around[-1] if around else ()

    while found := _TAG.search(html, at):
        skipped = hidden is not None or skipping and skipping[-1]
        if not skipped:
            parts.append(html[at: found.start()])
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if tag in INLINE_TAGS:
            if hidden is None and not found[1] and not skipped and _furniture(tag, found[3]) == "named":
                hidden, nested = tag, 0
            elif tag == hidden:
                nested += -1 if found[1] else 1
                if nested < 0:
                    hidden = None
            continue
        if tag == "br":
            parts.append(" ")
            continue
        hidden = None
        yield from block()
        if found[1]:
            if tag in path:
                keep = len(path) - 1 - path[::-1].index(tag)
                del path[keep:], labels[keep:], skipping[keep:], around[keep:]
            continue
        if tag in RAW_TAGS:
            end = _RAW_END[tag].search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID_TAGS or found[3].endswith("/"):
            continue
        ends = ENDS_OPEN.get(tag, {"p"})
        while path and path[-1] in ends:
            for opened in (path, labels, skipping, around):
                opened.pop()
        furniture = "" if tag in ("html", "body") else _furniture(tag, found[3])
        if tag == "header" and not ARTICLE_TAGS.isdisjoint(path):
            furniture = ""  # it has the article's title
        skipping.append(bool(skipping and skipping[-1]) or furniture == "always")
        outer = around[-1] if around else ()
        around.append((*outer, (found.start(), len(path))) if furniture in ("named", "maybe") else outer)
        path.append(tag)
        labels.append(f"{tag}*" if furniture == "named" else tag)
    if hidden is None and not (skipping and skipping[-1]):
        parts.append(html[at:])
    yield from block()


def text_blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """Every block that may be content, in page order: its tag path and its text on one line."""
    blocks = list(_all_blocks(html))
    held: dict[int, int] = defaultdict(int)
    spared = set()
    for path, text, around in blocks:
        article = max((depth for depth, tag in enumerate(path) if tag in ARTICLE_TAGS), default=-1)
        for element, depth in around:
            held[element] += len(text)
            if depth <= article:
                spared.add(element)
    total = sum(len(text) for _, text, _ in blocks)
    spared.update(element for element, length in held.items() if 2 * length > total)
    return [(path, text) for path, text, around in blocks if all(element in spared for element, _ in around)]


def _article(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path of the article that holds a block; empty outside and in named furniture."""
    if any(tag.endswith("*") for tag in path):
        return ()
    return next((path[:depth + 1] for depth, tag in enumerate(path) if tag in ARTICLE_TAGS), ())


def main_text(html: str) -> str:
    """The page's content blocks, joined by an empty line."""
    blocks = text_blocks(html)
    chars: dict[tuple, int] = defaultdict(int)
    marks: dict[tuple, int] = defaultdict(int)
    nodes: dict[tuple, int] = defaultdict(int)
    for path, text in blocks:
        length, points = len(text), len(_PUNCTUATION.findall(text))
        for depth in range(len(path) + 1):
            chars[path[:depth]] += length
            marks[path[:depth]] += points
            nodes[path[:depth]] += 1
    has_article = any(tag in ARTICLE_TAGS for path, _ in blocks for tag in path)
    scores = {}
    for path in {path for path, _ in blocks}:
        weight, length, points = 1.0, 0.0, 0.0
        for depth in range(len(path), -1, -1):
            around = path[:depth]
            # The whole page counts only for blocks directly in it.
            if (not around or around[-1] in ("html", "body")) and depth < len(path) - 1:
                break
            length = max(length, weight * chars[around] / nodes[around])
            points = max(points, weight * marks[around] / nodes[around])
            nested = depth and path[depth - 1] in NESTING_TAGS
            weight = max(weight * STEP_WEIGHT, NESTED_WEIGHT if nested and weight >= NESTED_WEIGHT else 0)
        inside = not has_article or any(tag in ARTICLE_TAGS for tag in path)
        scores[path] = (length * (1 + points)) ** 0.5 * (1 if inside else OUTSIDE_WEIGHT)
        if any(tag.endswith("*") for tag in path):
            scores[path] *= OUTSIDE_WEIGHT
    least = CONTENT_SHARE * max(scores.values(), default=0)
    chosen = {_article(path) for path, score in scores.items() if score >= least} - {()}
    return "\n\n".join(text for path, text in blocks if scores[path] >= least or _article(path) in chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` (the main text) of every row of ``pages``.

    A page that is null, empty or holds nothing but navigation and the like has an empty
    text. Other columns are not read; repeated rows stay.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        extract, "page_id long, url string, text string")
