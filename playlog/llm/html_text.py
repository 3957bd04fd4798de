"""Main text of web pages, by a tree-structured graphical model over their elements.

Every block element of a page is a plain container, content, or furniture such as
menus, adverts and comments. How well its own features (tag, class words, amount
of text, share of link text, closing punctuation) fit each state gives a
potential to each element, and how often states follow each other from parent to
child gives one to each edge. Sum-product messages, first from
the leaves up and then from the root down, give every element's exact
probability of being content, and the text of the probable ones is the result.

The potentials are learnt from pages that label themselves: what stands in an
``article`` or ``main`` element is content, except parts that their tag, role or
class words name as something else. Each such page is learnt twice, the second
time without its telling tags, so that plainer pages are judged by what is left.

Defined cases: null, empty and textless pages give an empty text; markup that is
never closed ends with its parent; without any self-labelled page to learn from,
these same rules decide alone.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATES = CONTAINER, CONTENT, FURNITURE = 0, 1, 2
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset(
    "head script style noscript template iframe object svg math canvas audio video select textarea button datalist".split()
)
MAIN_TAGS = frozenset(["article", "main"])
OTHER_TAGS = frozenset("nav footer aside form menu dialog".split())
#: Class, id and role words that name something other than the article.
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disclaimer footer form masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promoted recommended related reply replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: An element of the first group ends when one of the second begins inside the same parent.
ENDS = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
        "th": {"td", "th", "tr"}, "option": {"option"}}
SCOPES = frozenset("article aside body div dl html main ol section table ul".split())
NAME_WORD = re.compile(r"[a-z]+")
#: Bound of the fit: pages read.
MAX_PAGES = 2_000


@dataclass
class Block:
    """A block element; ``parent`` is its parent's place in the page's list."""

    tag: str
    parent: int
    names: set[str] = field(default_factory=set)
    characters: int = 0
    linked: int = 0
    closed: bool = False


class PageParser(HTMLParser):
    """The block elements of a page, parents first, and its runs of text with the element of each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("html", -1)]
        self.runs: list[tuple[int, list[str]]] = []
        self.open: list[tuple[str, int]] = [("html", 0)]
        # Places in ``open``: by tag, of block elements, and of those that a new block may end or must stay within.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.open_blocks, self.guides = [0], [0]
        self.hidden = self.links = 0
        self.fresh = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag not in INLINE:
            guide = len(self.guides) - 1
            while guide:
                place = self.guides[guide]
                other = self.open[place][0]
                if other in ENDS and (ENDS[other] is None or tag in ENDS[other]):
                    self.end(place)
                elif other in SCOPES:
                    break
                guide -= 1
            self.fresh = True
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        place = self.open[-1][1]
        if tag not in INLINE:
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
            self.blocks.append(Block(tag, place, set(NAME_WORD.findall(names))))
            place = len(self.blocks) - 1
            self.open_blocks.append(len(self.open))
        if tag in ENDS or tag in SCOPES:
            self.guides.append(len(self.open))
        self.places[tag].append(len(self.open))
        self.open.append((tag, place))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        places = self.places[tag]
        # An inline element ends only within its block.
        if places and (tag not in INLINE or places[-1] > self.open_blocks[-1]):
            self.end(places[-1])

    def end(self, place: int) -> None:
        for tag, _ in self.open[place:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
            self.fresh |= tag not in INLINE
            self.places[tag].pop()
        del self.open[place:]
        for kept in (self.open_blocks, self.guides):
            while kept[-1] >= place:
                kept.pop()

    def handle_data(self, data):
        if self.hidden:
            return
        if self.fresh:
            self.runs.append((self.open[-1][1], []))
            self.fresh = False
        self.runs[-1][1].append(data)
        block, size = self.blocks[self.runs[-1][0]], len(data.strip())
        block.characters += size
        block.linked += size if self.links else 0
        if size:
            block.closed = data.rstrip()[-1] in ".!?:;。！？…\"”»"


def named_states(blocks: list[Block]) -> list[int]:
    """The states of the elements as far as the page itself names them."""
    states: list[int] = []
    for b in blocks:
        above = states[b.parent] if b.parent >= 0 else CONTAINER
        named = b.tag in OTHER_TAGS or b.names & OTHER_WORDS or (b.tag == "header" and above != CONTENT)
        if above == FURNITURE or named:
            states.append(FURNITURE)
        else:
            states.append(CONTENT if b.tag in MAIN_TAGS else above)
    return states


def scaled(a: float, b: float, c: float) -> list[float]:
    """The three in proportion, adding up to 1 and none quite zero."""
    total = a + b + c
    return [max(a / total, 1e-100), max(b / total, 1e-100), max(c / total, 1e-100)]


def features(block: Block, plain: bool = False) -> list[str]:
    """What is seen of an element; ``plain`` leaves out telling tags."""
    tag = "div" if plain and block.tag in MAIN_TAGS | OTHER_TAGS | {"header"} else block.tag
    out = [f"tag {tag}", *(f"name {n}" for n in sorted(block.names))]
    if block.names & OTHER_WORDS:
        out.append("named other")
    if block.characters:
        out += [
            f"length {min(10, block.characters.bit_length())}",
            f"links {round(4 * block.linked / block.characters)}",
            f"closed {block.closed}",
        ]
    return out


class PageModel:
    """Potentials from counts of (feature, state) and (``>`` parent state, child state)."""

    def __init__(self, counts: dict[tuple[str, int], float]):
        total = [counts.get(("all", s), 0.0) + 1 for s in STATES]
        kinds = {f for f, _ in counts if " " in f}
        self.fits = {f: tuple([(counts.get((f, s), 0.0) + 0.5) / (total[s] + 1) for s in STATES]) for f in kinds}
        steps = np.array([[counts.get((f">{a}", b), 0.0) + 0.01 for b in STATES] for a in STATES])
        self.step = (steps / steps.sum(axis=1, keepdims=True)).tolist()
        self.learnt = total[CONTENT] > 1

    def fit(self, block: Block) -> list[float]:
        a = b = c = 1.0
        for x, y, z in filter(None, map(self.fits.get, features(block))):
            a, b, c = a * x, b * y, c * z
        return scaled(a, b, c)

    def marginals(self, blocks: list[Block]) -> list[float]:
        """Each element's probability of being content, given the whole page."""
        if not self.learnt:
            return [float(s == CONTENT) for s in named_states(blocks)]
        up = [self.fit(b) for b in blocks]
        messages = [[1.0, 1.0, 1.0]] * len(blocks)
        for i in range(len(blocks) - 1, 0, -1):
            x, y, z = up[i]
            messages[i] = m = scaled(*[a * x + b * y + c * z for a, b, c in self.step])
            parent = blocks[i].parent
            up[parent] = scaled(*[p * q for p, q in zip(up[parent], m)])
        # The root is a container. Each child gets its parent's belief without the child's own message.
        belief, columns = [[1.0, 0.0, 0.0]], list(zip(*self.step))
        for i in range(1, len(blocks)):
            x, y, z = [p / m for p, m in zip(belief[blocks[i].parent], messages[i])]
            belief.append(scaled(*[u * (a * x + b * y + c * z) for u, (a, b, c) in zip(up[i], columns)]))
        return [b[CONTENT] for b in belief]

    def main_text(self, html: str | None) -> str:
        page = PageParser(html or "")
        content = self.marginals(page.blocks)
        texts = (" ".join("".join(run).split()) for place, run in page.runs if content[place] > 0.5)
        return " ".join(t for t in texts if t)


def page_counts(html: str) -> Counter:
    """What one self-labelled page teaches; nothing if it marks no content."""
    blocks = PageParser(html).blocks
    states, out = named_states(blocks), Counter()
    if CONTENT in states:
        for b, state in zip(blocks[1:], states[1:]):
            out["all", state] += 2
            out[f">{states[b.parent]}", state] += 2
            out.update((f, state) for plain in (False, True) for f in features(b, plain))
    return out


def fit_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> PageModel:
    """Learn from ``html`` of at most about ``max_pages`` pages, chosen by a hash of their text."""
    known = pages.where("html IS NOT NULL").select("html")
    share = min(1.0, max_pages / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("html"), F.lit(1_000_003)) < F.lit(share * 1_000_003))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for batch in batches:
            for html in batch["html"]:
                total.update(page_counts(html))
        yield pd.DataFrame([(f, s, float(n)) for (f, s), n in total.items()], columns=["feature", "state", "n"])

    counted = sample.mapInPandas(count, "feature string, state int, n double").groupBy("feature", "state")
    return PageModel({(r.feature, r.state): r.n for r in counted.agg(F.sum("n").alias("n")).collect()})


def main_text(pages: DataFrame, html: Column, model: PageModel) -> Column:
    """The main text of an html column; never null."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.main_text(h) for h in batch], dtype=object)

    return extract(html)
