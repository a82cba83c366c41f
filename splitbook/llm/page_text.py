"""Main text of web pages, by wrappers induced from the pages of each host.

Pages of one host share a template. Each page's tree of blocks is aligned with the
tree of one page of its host by simple tree matching: two nodes match if their labels
do, and the children of matched nodes are aligned in order so that most nodes match.
A text that most different articles of the host have in the same slot belongs to the
template; slots whose text varies hold content.

Of the varying text, what is marked up as something else than the article is left out:
menus, headers, footers, sidebars, notices, adverts, forms and reader comments. A page
with an ``article`` or ``main`` element has its text there; on other pages, blocks that
consist mostly of links are left out as well.

Labels are a block's tag with its id or class, without digits. Sibling nodes with equal
labels share one node, except plain containers such as ``div``, which are told apart by
their position (from the 50th on they share one node), so trees stay small however
long a page is. A null page is empty; pages without a host count as one host; repeated
rows give repeated results, and other columns are ignored.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitbook.llm.frames import process_state, stored

#: A template text stands in this share of a host's different articles, and in this many at least.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.8, 4
MAX_DEPTH, PLAIN_POSITIONS = 60, 50

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
PLAIN = frozenset(("div", "section", "table", "ul", "ol", "td"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6", "hgroup"))
#: Their content is not text of the page.
UNREAD = frozenset("script style template noscript noembed noframes iframe object svg math canvas audio video head title select datalist button textarea".split())
RAW = frozenset(("script", "style", "textarea", "title", "noscript", "iframe", "noembed", "noframes"))
#: A start tag closes an open element of the first group, unless one of the second stands between.
CLOSES = {
    "li": (("li",), ("ul", "ol", "menu", "dir")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
}
#: Elements that are never the article, and words in ids, classes and roles that say the same.
OTHER_TAGS = frozenset(("nav", "aside", "footer", "form", "menu", "dialog", "search"))
OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent disqus footer masthead menu menubar modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+(?:>|\Z)|</?[a-zA-Z][^>]*+\Z""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_IN_HEAD = re.compile(r"<(script|style|title|noscript)(?=[\s>])|</head\s*>|<(?:body|header|main|article|div|h1|p)(?=[\s>])", re.IGNORECASE)
_HIDING = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass
class Node:
    """A node of a page's tree; siblings with equal labels are one node."""

    label: str
    parent: int
    children: dict[str, int] = field(default_factory=dict)


@dataclass
class Block:
    node: int
    text: str
    linked: int
    in_article: bool


def _words(value: str) -> list[str]:
    return re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())


class Page:
    """The tree of a page and its blocks of readable text in page order."""

    def __init__(self, source: str):
        self.nodes = [Node("page", -1)]
        self.blocks: list[Block] = []
        # Open elements: tag, node, whether their text is left out, whether they are in an article.
        self.open: list[tuple[str, int, bool, bool]] = [("page", 0, False, False)]
        self.text: list[str] = []
        self.links, self.linked = 0, 0
        self._read(source)

    def _read(self, source: str) -> None:
        at, end = 0, len(source)
        while at < end:
            tag = _TAG.search(source, at)
            if tag is None:
                self._add(source[at:])
                break
            if tag.start() > at:
                self._add(source[at : tag.start()])
            at = tag.end()
            name = tag[2] or tag[5]
            if not name:
                continue
            name = name.lower()
            if tag[1] or tag[4]:
                self._end(name)
            elif name in UNREAD:
                at = self._skip(source, at, name)
            else:
                self._start(name, tag[3] or tag[6] or "")
        self._close_block()

    @staticmethod
    def _skip(source: str, at: int, name: str) -> int:
        """Past an element whose content isn't read; ``head`` ends where the body starts."""
        if name == "head":
            # Scripts and styles in the head may spell out tags.
            while tag := _IN_HEAD.search(source, at):
                if not tag[1]:
                    return tag.end() if tag[0].startswith("</") else tag.start()
                start = source.find(">", tag.start()) + 1
                at = Page._skip(source, start, tag[1].lower()) if start else len(source)
            return at
        found = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.IGNORECASE).search(source, at)
        if found:
            return found.end()
        return len(source) if name in RAW else at

    def _add(self, text: str) -> None:
        if self.open[-1][2]:
            return
        self.text.append(text)
        if self.links:
            self.linked += len(text)

    def _close_block(self) -> None:
        if self.text:
            text = " ".join(html.unescape("".join(self.text)).split())
            if text:
                _, node, _, in_article = self.open[-1]
                self.blocks.append(Block(node, text, min(self.linked, len(text)), in_article))
            self.text = []
        self.linked = 0

    def _start(self, name: str, attributes: str) -> None:
        if name not in BLOCKS:
            if name == "br":
                self._add("\n")
            elif name == "a":
                self.links = 1
            return
        self._close_block()
        self._pop(*CLOSES.get(name, ((), ())))
        self._pop(("p",), ("td", "th", "li", "dd", "article", "section", "div", "aside", "form"))
        if name == "hr":
            return
        marks = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {}
        _, parent, other, in_article = self.open[-1]
        words = _words(f"{marks.get('id', '')} {marks.get('class', '')} {marks.get('role', '')}") if marks else []
        if not other and name != "body":
            other = (
                name in OTHER_TAGS
                or (name == "header" and not in_article)
                or "hidden" in marks
                or bool(_HIDING.search(marks.get("style", "")))
                or (name not in ("main", *HEADINGS) and self._named_other(words))
            )
        in_article = in_article or name in ("article", "main") or "main" in _words(marks.get("role", "")) or marks.get("itemprop") == "articleBody"
        self.open.append((name, self._node(parent, name, marks), other, in_article and not other))

    @staticmethod
    def _named_other(words: list[str]) -> bool:
        """Whether an element's names say it is not the article; ``with-sidebar`` and the like describe a page's layout."""
        return any(w in OTHER_WORDS and not (i and words[i - 1] in ("with", "has", "no", "without")) for i, w in enumerate(words))

    def _node(self, parent: int, name: str, marks: dict[str, str]) -> int:
        mark = re.sub(r"\d+", "", (marks.get("id") or marks.get("class") or "").split(" ")[0])
        label = f"{name}.{mark}" if mark else name
        siblings = self.nodes[parent].children
        key = label
        if name in PLAIN and not mark:
            position = siblings.get(f"#{name}", 0)
            siblings[f"#{name}"] = position + 1
            key = f"{label}/{min(position, PLAIN_POSITIONS)}"
        if key not in siblings:
            if len(self.open) > MAX_DEPTH:
                return parent
            siblings[key] = len(self.nodes)
            self.nodes.append(Node(label, parent))
        return siblings[key]

    def _pop(self, names: tuple[str, ...], barriers: tuple[str, ...]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in names:
                del self.open[i:]
                return
            if self.open[i][0] in barriers:
                return

    def _end(self, name: str) -> None:
        if name == "a":
            self.links = 0
        if name in BLOCKS and name not in ("body", "hr"):
            self._close_block()
            self._pop((name,), ("td", "th") if name in ("p", "li", "div") else ())

    def tree(self) -> str:
        """The tree's shape: label and parent of each node."""
        return json.dumps([[n.label, n.parent] for n in self.nodes], ensure_ascii=False, separators=(",", ":"))


def align(page: list, seed: list) -> dict[int, int]:
    """Simple tree matching: the nodes of ``page`` matched with nodes of ``seed``, as many as order and labels allow."""

    def children(nodes: list) -> list[list[int]]:
        found: list[list[int]] = [[] for _ in nodes]
        for i, (_, parent) in enumerate(nodes[1:], 1):
            found[parent].append(i)
        return found

    below, seed_below = children(page), children(seed)
    known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def match(a: int, b: int) -> tuple[int, list[tuple[int, int]]]:
        """Size of the best match of two subtrees, and the matched children."""
        if page[a][0] != seed[b][0]:
            return 0, []
        if (a, b) not in known:
            left, right = below[a], seed_below[b]
            best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
            for i, x in enumerate(left):
                for j, y in enumerate(right):
                    best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + match(x, y)[0])
            pairs, i, j = [], len(left), len(right)
            while i and j:
                if best[i][j] == best[i - 1][j]:
                    i -= 1
                elif best[i][j] == best[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((left[i], right[j]))
            known[a, b] = best[-1][-1] + 1, pairs
        return known[a, b]

    matched, waiting = {}, [(0, 0)]
    while waiting:
        a, b = waiting.pop()
        matched[a] = b
        waiting += match(a, b)[1]
    return matched


def slots(page: Page, seed: str) -> list[str]:
    """Each node's slot in the host's template: the node it matches, or its path from the nearest one that does."""
    kept, tree = process_state(), page.tree()
    known = kept.setdefault("page slots", {})
    if (tree, seed) not in known:
        if len(known) > 10_000:
            known.clear()
        nodes = json.loads(tree)
        matched = align(nodes, json.loads(seed)) if seed else {}
        found: list[str] = []
        for i, (label, parent) in enumerate(nodes):
            found.append(str(matched[i]) if i in matched else f"{found[parent]} {label}" if i else label)
        known[tree, seed] = found
    return known[tree, seed]


def _key(slot: str, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{slot}\n{text}") >> 1


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[Page]]]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield part, [Page(source or "") for source in part.column("html").to_pylist()]


def host_of(url: Column) -> Column:
    """Host of a URL in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def templates(pages: DataFrame) -> DataFrame:
    """For each host: the tree that its pages are aligned with (``seed``) and the keys of its template texts (``fixed``)."""
    chosen = pages.groupBy("host").agg(F.min_by("html", F.xxhash64("html")).alias("html"))

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, read in _pages(batches):
            yield pa.RecordBatch.from_pydict({"host": part.column("host"), "seed": pa.array([p.tree() for p in read], pa.string())})

    seeds = stored(chosen.mapInArrow(trees, "host string, seed string"), "page-trees")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, read in _pages(batches):
            hosts, keys, slot_keys, articles = [], [], [], []
            for host, seed, page in zip(part.column("host").to_pylist(), part.column("seed").to_pylist(), read):
                if not page.blocks:
                    continue
                slot = slots(page, seed)
                longest = max((b.text for b in page.blocks), key=len)
                # A slot counts once for each article, and so does each text in it.
                found = {(_key(s, ""), 0) for s in {slot[b.node] for b in page.blocks}}
                found |= {(_key(slot[b.node], ""), _key(slot[b.node], b.text)) for b in page.blocks}
                hosts += [host] * len(found)
                slot_keys += [s for s, _ in found]
                keys += [k for _, k in found]
                articles += [_key("", longest)] * len(found)
            columns = {"slot": slot_keys, "text": keys, "article": articles}
            yield pa.RecordBatch.from_pydict({"host": pa.array(hosts, pa.string())} | {k: pa.array(v, pa.int64()) for k, v in columns.items()})

    # Copies of one article count once, or their text would look like a template.
    seen = pages.join(seeds, "host").mapInArrow(texts, "host string, slot long, text long, article long").distinct()
    counts = stored(seen.groupBy("host", "slot", "text").count().filter(F.col("count") >= TEMPLATE_PAGES), "page-texts")
    in_all = counts.filter("text = 0").select("host", "slot", F.col("count").alias("pages"))
    fixed = counts.filter("text != 0").join(in_all, ["host", "slot"]).filter(F.col("count") >= TEMPLATE_SHARE * F.col("pages"))
    found = fixed.groupBy("host").agg(F.collect_set("text").alias("fixed"))
    return stored(seeds.join(found, "host", "left"), "page-templates")


def main_blocks(page: Page, slot: list[str], fixed: set[int]) -> list[str]:
    """The texts of the article's blocks, in page order."""
    articles = [b for b in page.blocks if b.in_article]
    candidates = articles or page.blocks
    varying = [b for b in candidates if _key(slot[b.node], b.text) not in fixed] if fixed else candidates
    # Where nearly the whole article is shared, the host's pages are versions of one article.
    if 2 * sum(len(b.text) for b in varying) < sum(len(b.text) for b in candidates) and (articles or not varying):
        varying = candidates
    if not articles:
        size: dict[int, int] = {}
        linked: dict[int, int] = {}
        for b in varying:
            size[b.node] = size.get(b.node, 0) + len(b.text)
            linked[b.node] = linked.get(b.node, 0) + b.linked
        varying = [b for b in varying if 2 * linked[b.node] <= size[b.node]]
    return [b.text for b in varying]


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of each of ``pages`` (page_id, url, html); blocks are parted by an empty line."""
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")
    ).withColumn("host", host_of(F.col("url")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, read in _pages(batches):
            texts = [
                "\n\n".join(main_blocks(page, slots(page, seed or ""), set(fixed or ())))
                for page, seed, fixed in zip(read, part.column("seed").to_pylist(), part.column("fixed").to_pylist())
            ]
            yield pa.RecordBatch.from_pydict({
                "page_id": part.column("page_id"),
                "url": part.column("url"),
                "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            })

    return pages.join(templates(pages), "host", "left").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
