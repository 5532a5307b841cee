"""Extract the main text of web pages by scoring their trees.

Menus, adverts and the like are left out by their tags. Each paragraph passes points for its length and commas to its
ancestors, less to farther ones. An ancestor's points are discounted by the share of its text that is in links. The
container with most points is kept, or the whole article around it, with those of its siblings that read like text.

Forms and elements with names such as `sidebar` are left out too, unless they hold an article or most of the page's
text: many pages stand in one form, or in a wrapper with a name like `has-sidebar`. There the points decide.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairline.llm.common import in_batches, table, text_of

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][\w:-]*)((?>=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|[!?/][^>]*(?:>|\Z)|[a-zA-Z][^>]*(?:>|\Z))""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is not markup, elements without content, and elements that are never part of an article.
RAW = frozenset("script style textarea title noscript iframe template xmp noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNWANTED = RAW | frozenset("nav footer aside button select svg canvas object audio video dialog menu head datalist".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
REGIONS = frozenset("article main".split())
# An element of the first kind ends an open one of the second, if no element of the third stands between.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
# Words in class names, ids and roles of what surrounds an article.
UNWANTED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination pager popup promo promoted promotion related replies reply "
    "respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Of these, the names of what readers write. It can be longer than the article, and each comment can be an <article>.
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
# Elements that lie deeper count as being at this depth, as in browsers, so that the time for a page grows with its length.
DEEPEST = 100


class Node:
    """`doubts`: the names that speak against the element, and `<form>` for a form."""

    __slots__ = ("article", "doubts", "length", "linked", "parent", "points", "tag", "unwanted")

    def __init__(self, tag: str, parent: Node | None, unwanted: bool, attributes: str = ""):
        self.tag, self.parent, self.unwanted = tag, parent, unwanted
        named = frozenset() if unwanted or tag in ("body", "html") else unwanted_names(attributes)
        self.article = tag == "main" or tag == "article" and not any(map(of_comments, named))
        self.doubts = frozenset() if tag in REGIONS and parent.tag not in REGIONS else named | {"<form>"} if tag == "form" else named
        self.points = 0.0
        self.length = self.linked = 0

    def ancestors(self):
        node = self.parent
        while node:
            yield node
            node = node.parent

    def score(self) -> float:
        return self.points * (1 - self.linked / max(1, self.length))


def words_in(name: str) -> set[str]:
    """The first and the last word of a name, which say what an element is: `related-posts`, but not `note-related-work`."""
    return {part.lower() for part in NAME_PARTS.findall(name)[:: max(1, len(NAME_PARTS.findall(name)) - 1)]}


def of_comments(name: str) -> bool:
    return not COMMENT_NAMES.isdisjoint(words_in(name))


def unwanted_names(attributes: str) -> frozenset[str]:
    """The element's classes, id and role that have a word that is usual around an article."""
    if "=" not in attributes:
        return frozenset()
    return frozenset(name for found in NAMES.findall(attributes) for name in "".join(found).split() if not UNWANTED_NAMES.isdisjoint(words_in(name)))


def blocks_of(html: str) -> list[tuple[Node, str, int]]:
    """The page's blocks of text in order, without those in unwanted tags, each with the element that holds it and the
    length of its links."""
    top = Node("", None, False)
    path, opened = [top], Counter()
    found: list[tuple[Node, str, int]] = []
    pieces: list[str] = []
    holder, linked, at, size = top, 0, 0, len(html)

    def end_block() -> None:
        nonlocal linked
        if pieces:
            if text := " ".join(unescape("".join(pieces)).split()):
                found.append((holder, text, linked))
            pieces.clear()
            linked = 0

    def leave(depth: int) -> None:
        while len(path) > depth:
            opened[path.pop().tag] -= 1

    while at < size:
        node = path[-1]
        match = TAG.search(html, at)
        begin = match.start() if match else size
        if begin > at and not node.unwanted:
            text = html[at:begin]
            if not pieces:
                holder = node
                while holder.tag in INLINE and holder.parent:
                    holder = holder.parent
            pieces.append(text)
            if opened["a"] and not text.isspace():
                linked += len(text)
        if not match:
            break
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag == "br" and not node.unwanted:
            pieces.append(" ")
        if tag not in INLINE:
            end_block()
        if closing:
            if opened[tag]:
                leave(next(depth for depth in range(len(path) - 1, 0, -1) if path[depth].tag == tag))
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else size
        elif tag not in VOID:
            ends, within = CLOSES.get(tag, ({"p"}, {"table", "button"}) if tag not in INLINE else ((), ()))
            if any(opened[x] for x in ends):
                depth = next(depth for depth in range(len(path) - 1, -1, -1) if path[depth].tag in ends or path[depth].tag in within)
                if path[depth].tag in ends:
                    leave(depth)
            if not attributes.endswith("/") or tag in INLINE:
                # A header inside an article holds its title, so it stays.
                around = path[-1].unwanted or tag in UNWANTED or tag == "header" and not any(opened[x] for x in REGIONS)
                node = Node(tag, path[-1], around, attributes)
                node.parent = path[min(len(path) - 1, DEEPEST)]
                path.append(node)
                opened[tag] += 1
    end_block()
    return found


def points_of(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def without_surroundings(blocks: list[tuple[Node, str, int]]) -> list[tuple[Node, str, int]]:
    """The blocks without those in doubtful elements. Elements that are or hold an article stay. A name whose elements
    hold most of the page's text is no doubt; that of comments still is, if there is other text."""
    rows = []
    for block in blocks:
        holder, text, linked = block
        path = [holder, *holder.ancestors()]
        rows.append((block, points_of(text) * max(0, 1 - linked / len(text)), [x for x in path if x.doubts], path))
    held: dict[str, float] = defaultdict(float)
    articles = set()
    for _, points, doubtful, path in rows:
        for name in frozenset().union(*(x.doubts for x in doubtful)):
            held[name] += points
        if doubtful and (first := next((at for at, x in enumerate(path) if x.article), None)) is not None:
            articles.update(x for x in path[first:] if x.doubts)
    if not held:
        return blocks
    half = sum(points for _, points, _, _ in rows) / 2
    other = any(points >= 2 and not any(map(of_comments, frozenset().union(*(x.doubts for x in doubtful)))) for _, points, doubtful, _ in rows)
    usual = {name for name, points in held.items() if points > half and not (other and of_comments(name))}
    for x in {x for _, _, doubtful, _ in rows for x in doubtful}:
        x.doubts -= usual
    return [block for block, _, doubtful, _ in rows if all(x in articles or not x.doubts for x in doubtful)]


def main_text(html: str) -> str:
    """The page's main text, a line for each block. It is empty if the page has none."""
    blocks = without_surroundings(blocks_of(html))
    if not blocks:
        return ""
    for holder, text, linked in blocks:
        points = points_of(text)
        holder.length += len(text)
        holder.linked += linked
        for level, node in enumerate(holder.ancestors()):
            node.length += len(text)
            node.linked += linked
            node.points += points / (1, 2)[level] if level < 2 else points / (3 * level)
        if holder.tag not in ("p", "pre", "td", "li", *HEADINGS):
            holder.points += points
    nodes = {id(x): x for holder, _, _ in blocks for x in (holder, *holder.ancestors())}
    best = max(nodes.values(), key=Node.score)
    least = max(3, 0.2 * best.score())
    around = {best, *best.ancestors()}
    best = next((x for x in reversed([best, *best.ancestors()]) if x.tag in REGIONS), best)

    def reads_like_text(node: Node) -> bool:
        return node.linked <= 0.3 * node.length and node.score() >= least

    def kept(holder: Node) -> bool:
        path = [holder, *holder.ancestors()]
        if best in path:
            return all(x in around or not x.doubts or reads_like_text(x) for x in path[: path.index(best)])
        sibling = next((x for x in path if x.parent is best.parent), None)
        if sibling is None or sibling.linked > 0.3 * sibling.length:
            return False
        if sibling.score() >= max(3, 0.2 * best.score()):
            return True
        # Parts of one text lie side by side in an element of their own.
        part = sibling.tag == best.tag and best.parent.tag not in ("", "html", "body")
        return best.tag not in REGIONS and (part or sibling.tag in ("p", "blockquote", "pre", *HEADINGS))

    return "\n".join(text for holder, text, _ in blocks if kept(holder))


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add each page's main text. Null or empty pages, and pages without text, have an empty one."""
    return pages.withColumn(text, in_batches(lambda rows: pa.array(map(main_text, rows.to_pylist()), pa.string()), "string", text_of(html)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page its address, main text and length."""
    return extract_text(table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
