"""Main text of web pages by scoring the element tree.

Every paragraph passes points for its length and its commas to the elements
around it, discounted by how much of it is link text. The container with most
points is kept whole, with the article or main element around it. Of the rest of the
page, everything is kept that is neither boilerplate nor mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
"""Elements whose text stands apart; all others, unknown ones included, run on within a line."""
UNSEEN = frozenset("script style noscript template head title svg math iframe object canvas select option button input textarea".split())
BOILERPLATE = frozenset("nav header footer aside form menu dialog".split())
NEVER_MAIN = r"ads?|advert[a-z]*|breadcrumbs?|comments?|cookies?|consent|disqus|footer|nav[a-z]*|newsletter|related|replies|sponsor[a-z]*|subscribe"
MAYBE_MAIN = r"menu|modal|popup|sidebar|toolbar"
MAYBE_MAIN_ALONE = r"banner|header|masthead|notice|promo[a-z]*|share|sharing|social|widgets?"
"""Words that name boilerplate. Elements named by the last two sorts, and forms, may also wrap the page; the last sort counts only without other words before it."""
BESIDE = r"site|page|main|top|bottom|left|right|primary|secondary|global|bar|box|list|links?|buttons?|icons?|section|area|block|wrap|wrapper|container|inner|text|\d+"
BOILERPLATE_NAME = re.compile(
    r"(?<!\S)(?!(?:\S*[_-])?(?:has|with|without|no|is|show|hide)[_-])"
    rf"(?:(?:[^\W_]+[_-]+)*(?:{NEVER_MAIN}|{MAYBE_MAIN})|(?:(?:{BESIDE})[_-]+)*(?:{MAYBE_MAIN_ALONE}))"
    rf"(?:[_-]+(?:{BESIDE}|{NEVER_MAIN}|{MAYBE_MAIN}|{MAYBE_MAIN_ALONE}))*(?!\S)", re.I)
"""A whole name that ends in such a word: `site-footer`, but not `has-sidebar`, which tells how a page is laid out."""
NEVER_MAIN_NAME = re.compile(rf"(?<![^\s_-])(?:{NEVER_MAIN})(?![^\s_-])", re.I)
LINK_LIST_NAME = re.compile(r"(?<![^\s_-])(?:nav[a-z]*|related|breadcrumbs?)(?![^\s_-])", re.I)
"""Names of link lists, which in an article may also name what a part is about."""
TITLE_NAME = re.compile(r"(?:\S+[_-])?header", re.I)
MAIN = frozenset(["article", "main"])
HEADINGS = {f"h{k}": k for k in range(1, 7)}
CLOSED_BY_BLOCK = frozenset(["p"])
ENDS_LIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LINKED_SHARE = 0.5
"""A block outside the main text is dropped if more of it than this is links."""


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None = None
    skipped: bool = False
    children: list[Element | str] = field(default_factory=list)
    points: float = 0.0
    linked: bool = False
    main: Element | None = None
    """The outermost article or main element around this one, or itself."""
    suspect: Element | None = None
    """The innermost element around this one, or itself, that looks like boilerplate; the root if none does."""
    never_main: bool = False
    may_be_prose: bool = False
    links: int = 0
    prose: int = 0
    main_prose: int = 0
    """Characters outside links, and those of them in articles and main elements."""


class _Tree(HTMLParser):
    """Builds the tree; unclosed and wrongly nested elements end where browsers end them, roughly."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("#root")
        self.root.suspect = self.root
        self.suspects: list[Element] = []
        self.open: Counter[str] = Counter()

    def _leave(self, node: Element) -> None:
        """End `node` and all open elements in it."""
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _close(self, tags: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of these tags, unless one of `within` lies between."""
        if not any(self.open[tag] for tag in tags):
            return
        node = self.at
        while node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        self._leave(node)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and not self.at.skipped:
            self._close(CLOSED_BY_BLOCK, frozenset(["table", "td", "th", "button", "object"]))
        if tag in ENDS_LIKE and not self.at.skipped:
            self._close(ENDS_LIKE[tag], frozenset(["ul", "ol", "dl", "table"]))
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = any(k == "hidden" or (k == "style" and re.search(r"display\s*:\s*none", v or "", re.I)) for k, v in attrs)
        above = self.at
        node = Element(tag, above, tag in UNSEEN or hidden or above.skipped, linked=above.linked or tag == "a", main=above.main, suspect=above.suspect)
        if node.main is None and tag in MAIN:
            node.main = node
        named = BOILERPLATE_NAME.search(names) if names and tag not in ("body", "html", "article", "main") else None
        # The header of an article holds its title.
        titles = above.main is not None and (tag == "header" or (named is not None and TITLE_NAME.fullmatch(named[0])))
        if not node.skipped and not titles and (tag in BOILERPLATE or named):
            node.never_main = tag in BOILERPLATE - {"form"} or bool(named and NEVER_MAIN_NAME.search(named[0]))
            node.may_be_prose = above.main is not None and tag not in BOILERPLATE and bool(LINK_LIST_NAME.search(named[0]))
            node.suspect = node
            self.suspects.append(node)
        above.children.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.at.tag == tag and tag in ("svg", "math"):
            self._leave(self.at)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close({tag}, frozenset() if tag in BLOCKS else frozenset(["article", "body", "div", "section", "td"]))

    def handle_data(self, data: str) -> None:
        at = self.at
        if not at.skipped:
            at.children.append(data)
            n = len(data.strip())
            if at.linked:
                at.suspect.links += n
            else:
                at.suspect.prose += n
                at.suspect.main_prose += n * (at.main is not None)

    def drop_boilerplate(self) -> None:
        """Skip the elements that look like boilerplate, but not those around the page's main text.

        Comments and the like may outweigh an article, so their text counts only
        if no other is there.
        """
        for node in reversed(self.suspects):  # inner ones first
            around = node.parent.suspect
            if not node.never_main:
                around.prose += node.prose
                around.main_prose += node.main_prose
        whole = self.root
        for node in self.suspects:
            if whole.main_prose:
                wraps = not node.never_main and node.main_prose > (0 if node.tag == "form" else whole.main_prose / 2)
            elif whole.prose:
                wraps = not node.never_main and node.prose > whole.prose / 2
            else:
                wraps = node.main_prose > 0
            node.skipped = not wraps and not (node.may_be_prose and node.prose > node.links)


def blocks(node: Element) -> list[tuple[Element, str, int]]:
    """(block element, text with single blanks, characters in links) in page order."""
    out: list[tuple[Element, str, int]] = []
    run: list[str] = []
    links = [0]

    def end(block: Element) -> None:
        text = " ".join("".join(run).split())
        if text:
            out.append((block, text, links[0]))
        run.clear()
        links[0] = 0

    # An explicit stack, as pages may nest deeper than Python calls do.
    stack: list[tuple[Element, Element, Iterator, bool]] = [(node, node, iter(node.children), False)]
    while stack:
        owner, block, rest, linked = stack[-1]
        child = next(rest, None)
        if child is None:
            stack.pop()
            if owner is block:
                end(block)
        elif isinstance(child, str):
            run.append(child)
            links[0] += len(child.strip()) * linked
        elif child.tag in ("br", "hr"):
            end(block)
        elif not child.skipped and child.tag not in VOID:
            own = child if child.tag in BLOCKS else block
            if own is child:
                end(block)
            stack.append((child, own, iter(child.children), linked or child.tag == "a"))
    return out


def main_text(html: str | None) -> str:
    """The text blocks of the page without boilerplate, one a line; empty if it has none."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    tree.drop_boilerplate()
    found = blocks(tree.root)
    scored: dict[int, Element] = {}
    for block, text, linked in found:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(linked / len(text), 1))
        # A paragraph's own element is no container; other blocks hold their text themselves.
        node, share = block.parent if block.tag in ("p", "pre", "li", "blockquote", *HEADINGS) else block, 1.0
        while node is not None and share > 0.1:
            node.points += points * share
            scored[id(node)] = node
            node, share = node.parent, share / 2
    if not scored:
        return ""
    best = max(scored.values(), key=lambda n: n.points)
    best = best.main or best

    inside, todo = {id(best)}, [best]
    while todo:
        parts = [child for child in todo.pop().children if isinstance(child, Element)]
        inside.update(map(id, parts))
        todo += parts

    kept: list[str] = []
    # By level of heading: whether text is kept between here and the next heading of that level or above.
    introduces = [False] * 7
    for block, text, linked in reversed(found):
        level = HEADINGS.get(block.tag)
        keep = linked <= LINKED_SHARE * len(text) or (level is not None and introduces[level]) or id(block) in inside
        if keep:
            kept.append(text)
        if level is not None:
            introduces[level:] = [False] * (7 - level)
        elif keep:
            introduces = [True] * 7
    return "\n".join(reversed(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """All columns of `pages` with `text`, from the whole `html`, and `n_chars`, its code points.

    Null, empty and text-free pages give an empty text. Columns of these two
    names are replaced.
    """
    pages = pages.drop("text", "n_chars")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            columns = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "text", "n_chars"])

    return pages.mapInArrow(extract, StructType([*pages.schema.fields, StructField("text", StringType()), StructField("n_chars", LongType())]))
