"""Main text of web pages by scoring the page's tree.

Every block of text passes points to the elements around it: more for length
and commas, less the more of it is link text.  The element with the most points
holds the article.  What stands beside it, or beside the elements around it, up to
the main element or the page, belongs to it too if it reads as text and is not a
list of links.  An article element keeps its bounds; other articles beside it stay.

Elements that never hold article text (menus, adverts, scripts and the like) are
known by their tag.  A class, id or role may say the same, but may also describe a
wrapper of the whole page, as in "has-sidebar", or the topic of a section, as in
"notice-period".  So it only counts against elements that hold at most half of the
text around them, and inside an article only if it says nothing else or the element
is mostly links.  Of a header inside an article the headings stay.

The time a page takes follows its length, however deep its elements are nested.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements without article text.
DROPPED = frozenset(
    "aside button canvas datalist dialog fieldset footer frameset head header iframe input "
    "map menu nav noscript object script select style svg template textarea title video "
    "audio".split())
#: Their content is plain text up to the end tag.
RAW = frozenset("script style textarea title iframe noscript template svg annotation "
                "annotation-xml".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand in blocks of their own.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
    "figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu "
    "nav ol option optgroup p pre search section summary table tbody td tfoot th thead tr "
    "ul".split())
#: Words in a class, id or role that mark something other than the article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising adsense alert banner breadcrumb breadcrumbs "
    "byline comment comments commentlist complementary consent contentinfo cookie cookies dialog "
    "disqus footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notices notification overlay pager pagination paywall popup "
    "promo promotion recommended related replies respond search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe subscription tags toolbar "
    "widget".split())
#: Words in such names that tell where something stands or what form it has, not its topic.
LAYOUT = frozenset(
    "area article articles bar block body bottom box button buttons card cards center column "
    "container content entry form global header icons inner item items js left links list main "
    "message more outer page panel post posts right row section site slot stories story text "
    "thread title top unit wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
WHOLES = ("article", "main")
#: A start tag of one of these ends an open element of the same group.
_SAME = {t: group for group in ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"},
                                {"option", "optgroup"}, {"tbody", "thead", "tfoot"})
         for t in group}
_HOLDERS = frozenset("ul ol menu dl table body div section article main".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_RIGHTS = re.compile(r"\W*(?:\u00a9|\(c\)|copyright\b)", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)


def _marked(rest: str) -> int:
    """2 if a name says nothing but what is not article text, 1 if it says so among others."""
    found = 0
    for names in _NAMES.findall(rest) if "=" in rest else ():
        for name in "".join(names).split():
            words = {w.lower() for w in _WORDS.findall(name)}
            if words & MARKS:
                found = max(found, 2 if words <= MARKS | LAYOUT else 1)
    return found


def _hidden(rest: str) -> bool:
    return ("=" in rest or "hidden" in rest) and _HIDDEN.search(
        re.sub(r"\"[^\"]*\"|'[^']*'", lambda m: m[0] if "display" in m[0] else "", rest)) is not None


class _Page:
    """Elements of a page by number, with their text blocks in page order."""

    def __init__(self, text: str, left_out: frozenset[int] = frozenset()):
        self.tags, self.parents = ["html"], [-1]
        #: Places in the page of marked elements that are dropped.
        self.left_out = left_out
        #: Place in the page of each marked element that is not dropped, and how sure its mark is.
        self.marked: dict[int, tuple[int, int]] = {}
        #: Length of plain and of link text straight inside each element.
        self.plain: Counter[int] = Counter()
        self.links: Counter[int] = Counter()
        #: Headers inside an article.
        self.heads: set[int] = set()
        self._open: Counter[str] = Counter()
        self.blocks: list[tuple[int, str, int]] = []
        self._parts: list[str] = []
        self._linked = 0
        self._read(text)

    def _flush(self, element: int) -> None:
        text = " ".join(html.unescape("".join(self._parts)).split())
        if text:
            self.blocks.append((element, text, min(self._linked, len(text))))
        self._parts, self._linked = [], 0

    def _add(self, text: str, link: bool, element: int) -> None:
        self._parts.append(text)
        if link:
            self._linked += len(text.strip())
        (self.links if link else self.plain)[element] += len(text.strip())

    def _read(self, text: str) -> None:
        stack, dropped, link, at = [0], 0, False, 0
        while match := _TOKEN.search(text, at):
            if not dropped and match.start() > at:
                self._add(text[at:match.start()], link, stack[-1])
            begin, at = match.span()
            end, tag, rest = match.group(1, 2, 3) if match.group(2) else match.group(4, 5, 6)
            if tag is None:
                continue
            tag = tag.lower()
            if not end and tag in RAW:
                close = re.compile(rf"</{tag}\s*>", re.I).search(text, at)
                at = close.end() if close else len(text)
            elif tag == "a":
                link = not end
            elif tag == "br":
                self._parts.append(" ")
            elif tag in VOID or tag not in BLOCKS and not (
                    _hidden(rest) or _marked(rest)):
                if end:
                    self._close(stack, tag, only=True)
                    if len(stack) < dropped:
                        dropped = 0
            elif end:
                if not dropped:
                    self._flush(stack[-1])
                self._close(stack, tag)
                if len(stack) < dropped:
                    dropped = 0
            else:
                if not dropped and tag in BLOCKS:
                    self._flush(stack[-1])
                self._imply(stack, tag)
                if len(stack) < dropped:
                    dropped = 0
                link = False
                self.tags.append(tag)
                self.parents.append(stack[-1])
                stack.append(len(self.tags) - 1)
                self._open[tag] += 1
                if not dropped and tag not in ("body", "html", "main"):
                    sure = 2 if tag == "form" else _marked(rest)
                    if tag == "header" and (self._open["article"] or self._open["main"]):
                        self.heads.add(stack[-1])
                    elif tag in DROPPED or _hidden(rest) or begin in self.left_out:
                        dropped = len(stack)
                    elif sure == 2 or sure and tag != "article":
                        self.marked[stack[-1]] = begin, sure
        if not dropped:
            self._add(text[at:], link, stack[-1])
            self._flush(stack[-1])

    def _end(self, stack: list[int], depth: int) -> None:
        self._open.subtract(self.tags[e] for e in stack[depth:])
        del stack[depth:]

    def _close(self, stack: list[int], tag: str, only: bool = False) -> None:
        for depth in range(len(stack) - 1, 0, -1) if self._open[tag] > 0 else ():
            open_tag = self.tags[stack[depth]]
            if open_tag == tag:
                return self._end(stack, depth)
            if only and open_tag in BLOCKS or tag == "p" and open_tag in _HOLDERS:
                return

    def _imply(self, stack: list[int], tag: str) -> None:
        if tag not in BLOCKS:
            return
        if self.tags[stack[-1]] == "p":
            self._end(stack, len(stack) - 1)
        same = _SAME.get(tag, ())
        for depth in range(len(stack) - 1, 0, -1) if any(self._open[t] > 0 for t in same) else ():
            open_tag = self.tags[stack[depth]]
            if open_tag in same:
                return self._end(stack, depth)
            if open_tag in _HOLDERS:
                return

    def above(self, element: int) -> Iterator[int]:
        """The element and those around it, from the inside out."""
        while element >= 0:
            yield element
            element = self.parents[element]

    def inside(self, values: dict[int, int]) -> list[int]:
        """Sum of the values of each element and of all elements in it."""
        sums = [values.get(e, 0) for e in range(len(self.tags))]
        for element in range(len(sums) - 1, 0, -1):
            sums[self.parents[element]] += sums[element]
        return sums

    def under(self, chosen: set[int]) -> list[bool]:
        """Whether each element is a chosen one or lies in one."""
        found: list[bool] = []
        for element, parent in enumerate(self.parents):
            found.append(element in chosen or parent >= 0 and found[parent])
        return found

    def small_marked(self) -> frozenset[int]:
        """Places of the marked elements that do not hold the article.

        They hold at most half of the plain text of the article or main element
        around them, or of the page, or stand beside such an element.  A form
        without paragraphs never holds the article.
        """
        plain, links = self.inside(self.plain), self.inside(self.links)
        wholes = {e: 1 for e, t in enumerate(self.tags)
                  if t in WHOLES and plain[e] and e not in self.marked}
        holds = self.inside(wholes)
        paragraphs = self.inside({e: 1 for e, t in enumerate(self.tags) if t == "p"})
        around = [0]
        for parent in self.parents[1:]:
            around.append(parent if self.tags[parent] in WHOLES else around[parent])
        small = set()
        for element, (place, sure) in self.marked.items():
            whole = around[element]
            if whole and sure == 1 and links[element] <= plain[element]:
                continue
            beside = wholes and not whole and not holds[element]
            bare = self.tags[element] == "form" and not paragraphs[element] and not holds[element]
            if beside or bare or 2 * plain[element] <= plain[whole]:
                small.add(place)
        return frozenset(small)

    def article(self, best: int) -> set[int]:
        """The elements that make up the article around its best element."""
        path = list(self.above(best))
        wholes = [e for e in path if self.tags[e] in WHOLES]
        prose: Counter[int] = Counter()
        for element, text, linked in self.blocks:
            prose[element] += _prose(text, linked)
        reads, paragraphs = self.inside(prose), self.inside(
            {e: 1 for e, n in prose.items() if n > 0 and self.tags[e] in ("p", "li", "pre", "td")})
        if wholes and self.tags[wholes[-1]] == "article":
            top = wholes[-1]
            return {top} | {e for e, parent in enumerate(self.parents)
                            if parent == self.parents[top] and self.tags[e] == "article"
                            and reads[e] >= 0}
        start = next((e for e in wholes if self.tags[e] == "article"), best)
        end = wholes[-1] if wholes else 0
        if start == end:
            return {end}
        first = self.parents[start]
        levels = set(path[path.index(first):path.index(end) + 1])
        return {start} | {
            e for e, parent in enumerate(self.parents)
            if parent in levels and e not in levels and e not in self.marked and reads[e] >= 0
            and (parent == first or paragraphs[e] or self.tags[e] in HEADINGS | {"article", "p"})}


def _prose(text: str, linked: int) -> int:
    """Positive for text to read, negative for links and copyright lines."""
    if _RIGHTS.match(text):
        return -4 * len(text)
    sentence = len(text) - linked > 3 and text[-1] in ".!?:;\u2026\"\u201d\u00bb"
    return len(text) if sentence else len(text) - 4 * linked


def _points(text: str, linked: int) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))


def main_text(page: str) -> str:
    """The article's blocks, one per line.

    Character references are decoded and white space within a block becomes
    one blank.  A page without text gives an empty string.
    """
    tree = _Page(page)
    if tree.marked:
        tree = _Page(page, tree.small_marked())
    if tree.heads:
        headers = tree.under(tree.heads)
        headings = tree.under({e for e, t in enumerate(tree.tags) if t in HEADINGS})
        tree.blocks = [b for b in tree.blocks if headings[b[0]] or not headers[b[0]]]
    scores: dict[int, float] = {}
    for element, text, linked in tree.blocks:
        holder = tree.parents[element] if tree.tags[element] in ("p", "li", "td", "pre") \
            else element
        for level, around in enumerate(tree.above(max(holder, 0))):
            if level > 4:
                break
            scores[around] = scores.get(around, 0) + _points(text, linked) / (1 + level)
    if not scores:
        return ""
    kept = tree.under(tree.article(max(scores, key=lambda e: (scores[e], -e))))
    return "\n".join(text for element, text, _ in tree.blocks if kept[element])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "") for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
             pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; a null page has an empty text.

    ``n_chars`` counts code points.  Pages are independent of each other.
    """
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")
