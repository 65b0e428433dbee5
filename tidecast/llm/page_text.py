"""Main text of web pages by wrapper induction.

Pages of one host share a template.  The DOM trees of all pages of a host are aligned by simple tree matching and merged:
nodes whose text stays the same belong to the template, nodes whose text varies are slots for content.  Slots that a tag,
role or class marks as a menu, advert, footer and so on belong to the template too, whatever they say; an element that is
marked as the article is content.  The result, the host's wrapper, is a small tree of decisions.  Every page is aligned
with its host's wrapper, and the text of its content nodes is taken.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import reduce
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import slices, store

# Hosts whose wrappers a task builds at a time, and the shares in which wrappers of one host are merged, step by step.
HOSTS_HELD = 2000
SHARES = (256, 16, 1)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on within a line; all others begin and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
# Elements, roles and names (a whole class or id) that mark what isn't part of the article.
NOT_TEXT = frozenset(
    "head script style noscript template iframe object svg canvas nav footer aside form button select textarea menu dialog"
    .split()
)
NOT_TEXT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog menu menubar alert".split())
NOT_TEXT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice"
    " banner newsletter subscribe subscription signup sidebar comment comments disqus related recommended share sharing"
    " social breadcrumb breadcrumbs menu nav navbar navigation footer popup modal overlay pagination pager toolbar".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Closing a paragraph or list item may be left out before these.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav"
    " ol p pre section table ul".split()
)
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("html body article main section div table ul ol dl td th blockquote form aside nav header footer".split())


class Node:
    """An element: its tag, a label for matching, children (elements and strings) and what its marks say about it.

    ``doubtful`` elements have a name that speaks against them; ``settle_names`` decides.
    """

    __slots__ = ("tag", "label", "children", "mark", "doubtful")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.children = tag, []
        names = (attrs.get("class") or "").lower().split()
        if tag not in HEADINGS:  # the id of a heading repeats its words
            names.append((attrs.get("id") or "").strip().lower())
        # Numbers in a class often name the page.
        self.label = re.sub("[0-9]+", "0", f"{tag}.{(attrs.get('class') or '').strip().lower()}")
        self.mark, self.doubtful = "", False
        roles = (attrs.get("role") or "").lower().split()
        hidden = "hidden" in attrs or (attrs.get("aria-hidden") or "").lower() == "true"
        if tag in ("html", "body"):
            return
        if tag in NOT_TEXT or hidden or NOT_TEXT_ROLES.intersection(roles):
            self.mark = "template"
            return
        self.doubtful = not NOT_TEXT_NAMES.isdisjoint(names)
        if tag in ("article", "main") or "main" in roles or "article" in roles:
            self.mark = "content"


def blocks_of(node: Node) -> list[Node]:
    """The children that are blocks."""
    return [c for c in node.children if isinstance(c, Node) and c.tag not in INLINE and c.tag not in VOID]


class TreeBuilder(HTMLParser):
    """Builds the element tree; repairs tags that are left open or closed without being open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Node("html", {})]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in ENDS_PARAGRAPH:
            self._close(("p",))
        elif tag in SIBLINGS:
            self._close(SIBLINGS[tag])
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def _close(self, tags: tuple[str, ...]) -> None:
        """Close the innermost of these elements, unless a container stands between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in SCOPES:
                return

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i].tag in SCOPES:
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def settle_names(root: Node) -> None:
    """Mark doubtful elements as template, except those that hold the article or most of the page's text."""
    order: list[tuple[Node, int]] = []
    stack = [(root, -1)]
    while stack:
        node, parent = stack.pop()
        if node.mark != "template":
            stack.extend((c, len(order)) for c in node.children if isinstance(c, Node))
            order.append((node, parent))
    if not any(node.doubtful for node, _ in order):
        return
    sizes = [sum(len(c.strip()) for c in node.children if isinstance(c, str)) for node, _ in order]
    for i in range(len(order) - 1, 0, -1):
        sizes[order[i][1]] += sizes[i]
    articles = [i for i, (node, _) in enumerate(order) if node.mark == "content" and not node.doubtful]
    at, holders = max(articles, key=sizes.__getitem__, default=-1), set()
    while at >= 0:
        holders.add(at)
        at = order[at][1]
    for i, (node, _) in enumerate(order):
        if node.doubtful and i not in holders and 2 * sizes[i] <= sizes[0]:
            node.mark = "template"


def wrap_lines(root: Node) -> None:
    """Give text that stands beside block elements an element of its own, together with its inline neighbours."""
    stack = [root]
    while stack:
        node = stack.pop()
        inner = blocks_of(node)
        if node.mark == "template" or not inner:
            continue
        stack += inner
        children: list[Node | str] = []
        line = None
        for child in node.children:
            if isinstance(child, Node) and child.tag not in INLINE and child.tag not in VOID:
                line = None
                children.append(child)
            elif line:
                line.children.append(child)
            elif isinstance(child, Node) or child.strip():
                line = Node("#line", {})
                line.children.append(child)
                children.append(line)
        node.children = children


def parse(html: str) -> Node:
    """The tree of a page; a tag that the page's end cuts off is no text."""
    tail = html.rfind("<")
    if tail > html.rfind(">") and html[tail + 1 : tail + 2].isalpha():
        html = html[:tail]
    builder = TreeBuilder()
    root = builder.open[0]
    builder.feed(html)
    builder.close()
    settle_names(root)
    wrap_lines(root)
    return root


def blocks(node: Node, chosen: set[int] | None = None) -> list[str]:
    """Texts of the blocks below ``node`` in page order, without marked template parts.

    ``chosen`` holds the ids of the nodes to read from; None reads all.
    """
    done: list[str] = []
    line: list[str] = []

    def end() -> None:
        if text := " ".join("".join(line).split()):
            done.append(text)
        line.clear()

    # A stack instead of recursion: broken pages can nest thousands of elements.
    stack: list[tuple[Node | str | None, bool]] = [(node, chosen is None)]
    while stack:
        item, wanted = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            if wanted:
                line.append(item)
        elif item.mark != "template":
            wanted = wanted or id(item) in chosen
            if item.tag not in INLINE:
                end()
                stack.append((None, False))
            stack.extend((child, wanted) for child in reversed(item.children))
    end()
    return done


class Slot:
    """A node of a wrapper: its label, decision and children.

    The decision is ``content``, ``template``, ``mixed`` (a container of text and template parts) or empty: see the
    children.  ``seen`` sums up all pages that have text there: the least and greatest hash of a page, those of the node's
    text, and whether it is mostly links everywhere.  ``nodes`` are the page's own nodes, ``text`` and ``linked`` what they
    say.
    """

    __slots__ = ("label", "decision", "children", "seen", "nodes", "text", "linked")

    def __init__(self, label: str, decision: str = "", children: list[Slot] | None = None, seen: list | None = None):
        self.label, self.decision, self.children, self.seen = label, decision, children or [], seen or []
        self.nodes, self.text, self.linked = [], "", False

    def packed(self) -> list:
        return [self.label, self.decision, [c.packed() for c in self.children], self.seen]

    @classmethod
    def unpacked(cls, packed: list) -> Slot:
        return cls(packed[0], packed[1], [cls.unpacked(c) for c in packed[2]], packed[3])

    def sign(self, page: int) -> Slot:
        """Note what the page says in each unmarked node."""
        if self.text:
            text = xxhash.xxh3_64_intdigest(self.text)
            self.seen = [page, page, text, text, self.linked]
        for child in self.children:
            child.sign(page)
        return self


# Below this depth a page is read as one slot.
MAX_DEPTH = 40


def skeleton(node: Node, depth: int = 0) -> Slot:
    """The part of a tree that alignment needs: marked nodes are leaves, and equal neighbours are one slot."""
    slot = Slot(f"{node.label} {node.mark}", node.mark)
    slot.nodes.append(node)
    elements = [c for c in node.children if isinstance(c, Node)]
    inner = blocks_of(node)
    if node.mark or not inner or depth >= MAX_DEPTH:
        slot.text = "" if node.mark else " ".join(blocks(node))
        links = sum(len(" ".join(blocks(c))) for c in elements if c.tag == "a") if slot.text else 0
        slot.linked = bool(links) and links > 0.5 * len(slot.text)
        return slot
    for child in inner:
        made = skeleton(child, depth + 1)
        last = slot.children[-1] if slot.children else None
        if last and last.label == made.label and last.decision == made.decision and not made.children and not last.children:
            last.text += " " + made.text
            last.nodes += made.nodes
            last.linked = last.linked and made.linked
        else:
            slot.children.append(made)
    return slot


def match(a: Slot, b: Slot) -> tuple[int, list[tuple[Slot, Slot]]]:
    """Simple tree matching: the most nodes that can be paired in order, level by level, and the pairs."""
    if a.label != b.label:
        return 0, []
    if len(a.children) == len(b.children) and all(x.label == y.label for x, y in zip(a.children, b.children, strict=True)):
        found = [match(x, y) for x, y in zip(a.children, b.children, strict=True)]
        return 1 + sum(f[0] for f in found), [(a, b), *(pair for f in found for pair in f[1])]
    width = len(b.children)
    best: list[tuple[int, tuple]] = [(0, ())] * (width + 1)  # pairs as linked lists, so that cells share them
    for x in a.children:
        row = [(0, ())]
        for j, y in enumerate(b.children):
            top = max(best[j + 1], row[j], key=lambda cell: cell[0])
            if x.label == y.label:
                score, pairs = match(x, y)
                if best[j][0] + score > top[0]:
                    top = (best[j][0] + score, (best[j][1], pairs))
            row.append(top)
        best = row
    pairs, link = [(a, b)], best[-1][1]
    while link:
        link, own = link
        pairs += own
    return best[-1][0] + 1, pairs


def seen_by_both(a: list, b: list) -> list:
    """What two sets of pages say in a node, summed up."""
    if not a or not b:
        return a or b
    return [min(a[0], b[0]), max(a[1], b[1]), min(a[2], b[2]), max(a[3], b[3]), a[4] and b[4]]


def merge(a: Slot, b: Slot) -> Slot:
    """Both trees in one: matched nodes once, and all others at their place between these.  Changes ``a``."""
    pairs = match(a, b)[1]
    partner = {id(y): x for x, y in pairs}
    for x, y in pairs:
        x.seen = seen_by_both(x.seen, y.seen)
        if any(id(c) not in partner for c in y.children):
            place = {id(c): i for i, c in enumerate(x.children)}
            children, done = [], 0
            for child in y.children:
                if id(child) in partner:
                    upto = place[id(partner[id(child)])] + 1
                    children += x.children[done:upto]
                    done = upto
                else:
                    children.append(child)
            x.children = children + x.children[done:]
    return a


def tree_of(html: str) -> Slot:
    """The tree of one page, ready to be merged with others."""
    return skeleton(parse(html)).sign(xxhash.xxh3_64_intdigest(html.encode("utf-8", "replace")))


def induce(pages: list[str]) -> Slot:
    """The wrapper of pages that share a template."""
    tree = reduce(merge, map(tree_of, pages))
    return _decide(tree, _has_content(tree))


def _has_content(slot: Slot) -> bool:
    return slot.decision == "content" or any(map(_has_content, slot.children))


def _decide(slot: Slot, marked: bool) -> Slot:
    """Settle each slot; where the page marks its article, nothing outside it is content."""
    decision = slot.decision
    if slot.children:
        children = [_decide(c, marked) for c in slot.children]
        kinds = {c.decision for c in children}
        if len(kinds) == 1:
            decision = kinds.pop()
        elif not marked and any(c.decision == "content" and not c.children for c in children):
            decision = "mixed"
        return Slot(slot.label, decision, children)
    constant = linked = False
    if slot.seen:
        first_page, last_page, least_text, greatest_text, linked = slot.seen
        constant = first_page < last_page and least_text == greatest_text
    return Slot(slot.label, decision or ("template" if marked or constant or linked else "content"))


def extract(html: str, wrapper: Slot | None) -> str:
    """Article text of one page: its blocks in page order, joined by one blank.

    A page without a wrapper, or whose tree has no place for its wrapper's content, is read by a wrapper of its own.
    """
    root = parse(html)
    tree = skeleton(root)
    for plan in (wrapper, None):
        plan = plan or _decide(tree.sign(0), _has_content(tree))
        chosen = _content_nodes(tree, plan)
        if chosen and (found := blocks(root, chosen)):
            return " ".join(found)
    return ""


def _content_nodes(tree: Slot, plan: Slot) -> set[int]:
    """Ids of the page's nodes that the wrapper calls content.

    Nodes it doesn't know count if the page marks them so, or if they stand in a container of text.
    """
    known = {id(own): its for its, own in match(plan, tree)[1]}
    chosen: set[int] = set()
    stack = [(tree, "")]
    while stack:
        slot, around = stack.pop()
        its = known.get(id(slot))
        decision = slot.decision or (its.decision if its else "content" if around == "mixed" else "")
        if decision == "content" or decision == "mixed" and not slot.children:
            chosen.update(map(id, slot.nodes))
        elif decision != "template":
            stack.extend((child, decision) for child in slot.children)
    return chosen


def host_of(url: str = "url"):
    """Lower-case host name of a URL column; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and its packed ``wrapper``, induced from all pages of each host.

    Every task merges the pages that it reads.  What the tasks found for a host is merged in steps, so a very large host
    doesn't meet in one task.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Slot] = {}

        def found() -> pa.RecordBatch:
            trees = [json.dumps(t.packed()) for t in held.values()]
            return pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(trees, pa.string())], names=["host", "wrapper"])

        for batch in slices(batches):
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                tree = tree_of(html)
                held[host] = merge(held[host], tree) if host in held else tree
            if len(held) > HOSTS_HELD:
                yield found()
                held.clear()
        yield found()

    def join(last: bool):
        def run(key: tuple, rows: pa.Table) -> pa.Table:
            tree = reduce(merge, (Slot.unpacked(json.loads(w)) for w in sorted(rows["wrapper"].to_pylist())))
            tree = _decide(tree, _has_content(tree)) if last else tree
            return pa.table({"host": [key[0].as_py()], "wrapper": [json.dumps(tree.packed())]})

        return run

    named = pages.select(host_of().alias("host"), "html").where("host <> '' AND html IS NOT NULL")
    found = named.mapInArrow(build, "host string, wrapper string")
    for shares in SHARES:
        share = F.pmod(F.xxhash64("wrapper"), F.lit(shares)).alias("share")
        found = found.groupBy("host", share).applyInArrow(join(shares == SHARES[-1]), "host string, wrapper string")
    return found


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and article ``text`` of every page, one row per input row.

    Null, empty and text-free pages have an empty text.  Pages without a host are read on their own.  Other columns are
    ignored; repeated rows give repeated results.
    """
    wrappers = store(induce_wrappers(pages), "wrappers")
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    # The wrappers are one short row per host: Spark broadcasts them while they are small and shuffles them otherwise.
    joined = pages.select("page_id", "url", "html", host_of().alias("host")).join(wrappers, "host", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Slot] = {}
        for batch in slices(batches):
            texts = []
            for html, packed in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist(), strict=True):
                if packed and packed not in known:
                    known = known if len(known) < 10_000 else {}
                    known[packed] = Slot.unpacked(json.loads(packed))
                texts.append(extract(html, known.get(packed)) if html else "")
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    return joined.select("page_id", "url", "html", "wrapper").mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    )
