"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into blocks at its block-level tags.  Each block is described by its number
of words and its share of words in links, by the same two numbers of the blocks before and
after it, and by whether it stands in an element that names its role, such as a menu or an
article.  A decision tree trained on a small table of labelled blocks then tells main text
from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql.types import StringType

from qalake.llm.html_examples import EXAMPLES
from qalake.llm.texts import text_function

# No part gives back what it took, and an unclosed tag ends with the page, as in browsers: the
# time stays in proportion to the page's length.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)
                   (?:>|\Z)|<[!?][^>]*+(?:>|\Z)|[^<]+|<""", re.S | re.X)
HIDDEN = re.compile(r"</(script|style|noscript|template|svg|textarea|select|iframe|object|title)"
                    r"\s*>", re.I)
HIDDEN_TAGS = frozenset("script style noscript template svg textarea select iframe object title"
                        .split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins"
                   " kbd label mark q s samp small span strike strong sub sup time tt u var wbr"
                   .split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN_TAGS = frozenset(["article", "main"])
SIDE_TAGS = frozenset("nav header footer aside form menu dialog button".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|breadcrumbs?|comments?|complementary|consent|"
    r"contentinfo|cookies?|disqus|footer|login|menu|navbar|nav|navigation|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|replies|reply|share|sharing|"
    r"sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
# Stand beside main text as well as around it, so that words and links have to decide.
UNSURE_NAMES = re.compile(r"(?:^|[\s_-])(?:banner|header|masthead|search)(?:$|[\s_-])", re.I)
# Say what kind of page it is, or that it has or lacks such an element elsewhere.
LAYOUT_NAMES = re.compile(r"(?:^|(?<=\s))(?:(?:\S*[_-])?(?:has|no|with|without)[_-]\S+|"
                          r"\S+[_-](?:page|open|closed|enabled|disabled)(?=\s|$))", re.I)
# The heading of an article belongs to it.
OWN_HEADINGS = re.compile(r"(?:^|(?<=\s))(article|content|entry|post|story)[_-]header(?=\s|$)", re.I)
# Articles in these are not the page's own.
OTHERS_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|related|replies|reply)(?:$|[\s_-])", re.I)
MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-])", re.I)


@dataclass
class Block:
    text: str
    words: int
    linked: int
    role: int  # 1 in main text, 0 unknown, -1 maybe beside it, -2 or less beside it


@dataclass
class Reader:
    """Collects the blocks of one page."""

    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    links: int = 0
    roles: list[tuple[str, int]] = field(default_factory=list)
    opened: Counter[str] = field(default_factory=Counter)  # tags in ``roles``

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            role = self.roles[-1][1] if self.roles else 0
            self.blocks.append(Block(" ".join(words), len(words), min(self.linked, len(words)),
                                     role))
        self.parts, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.links += 1
        inside = self.roles[-1][1] if self.roles else 0
        names = " ".join(m[1].strip("\"'") for m in NAMES.finditer(attributes))
        names = OWN_HEADINGS.sub(r"\1", LAYOUT_NAMES.sub("", names))
        if tag in ("html", "body") or tag in VOID:
            return
        if inside == 1 and tag == "header":
            role = 0  # an article's own heading
        elif tag in SIDE_TAGS or OTHERS_NAMES.search(names):
            role = -3
        elif tag != "main" and SIDE_NAMES.search(names):
            role = -2
        elif tag in MAIN_TAGS or MAIN_NAMES.search(names):
            role = 1
        elif UNSURE_NAMES.search(names):
            role = -1
        else:
            role = 0
        if role or self.opened[tag]:
            # Nothing within a menu or a comment becomes main text again.  Within an element
            # that only has a name of that kind, an article does.
            regained = role == 1 and (inside == -1 or inside == -2 and tag in MAIN_TAGS)
            self.roles.append((tag, role if regained else min(inside, role) if inside < 0
                               else role or inside))
            self.opened[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        while self.opened[tag]:
            last, _ = self.roles.pop()
            self.opened[last] -= 1
            if last == tag:
                break


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with white space and character references resolved."""
    reader, at = Reader(), 0
    while token := TOKEN.match(page, at):
        at = token.end()
        closing, tag, attributes = token[1], token[2], token[3]
        if tag is None:
            if token[0][:2] not in ("<!", "<?"):
                text = html.unescape(token[0])
                reader.parts.append(text)
                reader.linked += len(text.split()) if reader.links else 0
            continue
        tag = tag.lower()
        if tag not in INLINE:
            reader.end_block()
            reader.links = 0
        elif tag == "br":
            reader.parts.append(" ")
        if closing:
            reader.close(tag)
        elif tag in HIDDEN_TAGS:
            end = next((m for m in HIDDEN.finditer(page, at) if m[1].lower() == tag), None)
            at = end.end() if end else len(page)
        else:
            reader.open(tag, attributes)
    reader.end_block()
    return reader.blocks


def features(blocks: list[Block]) -> np.ndarray:
    """Per block: role, then words and link density of itself, the one before and the one after."""
    own = np.array([[b.words, b.linked / b.words] for b in blocks], float).reshape(-1, 2)
    none = np.zeros((1, 2))
    role = np.array([[max(b.role, -2)] for b in blocks], float).reshape(-1, 1)
    return np.hstack([role, own, np.vstack([none, own])[:len(own)],
                      np.vstack([own[1:], none])[:len(own)]])


@dataclass
class Tree:
    """A decision on one feature, or the answer where ``below`` is missing."""

    answer: bool
    feature: int = 0
    limit: float = 0.0
    below: Tree | None = None
    above: Tree | None = None

    def classify(self, rows: np.ndarray) -> np.ndarray:
        if self.below is None or self.above is None:
            return np.full(len(rows), self.answer)
        low = rows[:, self.feature] <= self.limit
        out = np.empty(len(rows), bool)
        out[low], out[~low] = self.below.classify(rows[low]), self.above.classify(rows[~low])
        return out


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Tree:
    """Splits where the labels' impurity (Gini) falls most; the first such split in a tie."""
    leaf = Tree(bool(labels.mean() >= 0.5))
    if depth == 0 or labels.all() or not labels.any():
        return leaf
    best, split = len(labels) * labels.mean() * (1 - labels.mean()) - 1e-9, None
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, f] <= limit
            mixed = sum(len(p) * p.mean() * (1 - p.mean()) for p in (labels[low], labels[~low]))
            if mixed < best - 1e-9:
                best, split = mixed, (f, float(limit))
    if split is None:
        return leaf
    low = rows[:, split[0]] <= split[1]
    return Tree(leaf.answer, *split, grow(rows[low], labels[low], depth - 1),
                grow(rows[~low], labels[~low], depth - 1))


def labelled_blocks(examples: list[str] = EXAMPLES) -> tuple[np.ndarray, np.ndarray]:
    """The training table: the examples' blocks, main text being marked by a leading ``+``."""
    rows, labels = [], []
    for page in examples:
        blocks = read_blocks(page)
        rows.append(features(blocks))
        labels += [b.text.startswith("+") for b in blocks]
    return np.vstack(rows), np.array(labels)


def main_text(page: str | None, tree: Tree) -> str:
    """The main text's blocks, one per line; empty for NULL and for pages without any."""
    blocks = read_blocks(page or "")
    if not blocks:
        return ""
    keep = tree.classify(features(blocks))
    return "\n".join(b.text for b, k in zip(blocks, keep, strict=True) if k)


def main_text_column(page: Column) -> Column:
    """Column of the main texts of a column of pages, by a tree grown on the labelled blocks."""
    tree = grow(*labelled_blocks())
    return text_function(lambda html: main_text((html or b"").decode(), tree), StringType())(page)
