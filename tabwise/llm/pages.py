"""Main text of web pages by a conditional random field over their blocks.

A page is read as a chain of leaf blocks, the runs of text between block-level tags.  Features of a
block are the tags and names of the elements around it and the shape of its text.  A linear-chain
field, trained on labelled pages, weighs them together with how labels follow each other; Viterbi
decoding gives the likeliest labels of a whole page.  Training takes seconds and happens where the
job starts; the weights, one pair for each feature, go to the tasks.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html iframe label legend li main menu nav "
    "ol optgroup option p pre section select summary table tbody td textarea tfoot th thead title tr ul".split()
)
#: elements without content, and elements whose text is never shown
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = frozenset("script style template noscript title svg iframe object select textarea button".split())
#: elements that end when one of their own kind begins beside them
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

_NAME = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    features: list[str]


@dataclass
class _Element:
    tag: str
    marks: frozenset[str]
    nearest: str
    hidden: bool


class _Reader(HTMLParser):
    """Collects the blocks of a page; unclosed and misplaced tags don't matter."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [_Element("", frozenset(), "", False)]
        self.parts: list[str] = []
        self.linked = self.link = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.link = 1
        if tag not in BLOCK_TAGS and tag not in HIDDEN_TAGS:
            return
        self.finish()
        if tag in VOID_TAGS:
            return
        if tag in SELF_CLOSING and self.open[-1].tag == tag or self.open[-1].tag == "p":
            self.open.pop()
        above = self.open[-1]
        names = [y for k, v in attrs if k in ("class", "id", "role") and v for y in _NAME.findall(v.lower())]
        marks = [tag, *("." + x for x in names)]
        telling = [x for x in marks if x not in ("html", "body", "div", "p", "ul", "ol", "li", "table", "tbody", "tr")]
        self.open.append(
            _Element(
                tag,
                above.marks if above.marks.issuperset(marks) else above.marks.union(marks),
                "+".join(telling) if telling else above.nearest,
                above.hidden or tag in HIDDEN_TAGS,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = 0
        if tag not in BLOCK_TAGS and tag not in HIDDEN_TAGS:
            return
        self.finish()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.parts.append(data)
            self.linked += self.link * len(data)

    def finish(self) -> None:
        """End the block that is being read."""
        text = " ".join("".join(self.parts).split())
        if text:
            around, words = self.open[-1], text.count(" ") + 1
            self.blocks.append(
                Block(
                    text,
                    [
                        "any",
                        "in " + around.tag,
                        *("near " + x for x in around.nearest.split("+")),
                        *("under " + x for x in around.marks),
                        f"words {min(6, words.bit_length())}",
                        f"links {round(3 * min(1, self.linked / len(text)))}",
                        "stop" if text[-1] in ".!?:\"'" else "no stop",
                    ],
                )
            )
        self.parts, self.linked = [], 0


def read_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in their order; none for NULL."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.finish()
    return reader.blocks


@dataclass
class ChainField:
    """Weights of features for label 1 over label 0, and of each label after each other."""

    weights: dict[str, float] = field(default_factory=dict)
    follows: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def scores(self, blocks: list[Block]) -> list[float]:
        weights = self.weights
        return [sum([weights.get(x, 0.0) for x in block.features]) for block in blocks]

    def decode(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels of the whole chain (Viterbi)."""
        if not blocks:
            return []
        (a, b), (c, d) = self.follows
        scores, back = self.scores(blocks), []
        zero, one = 0.0, scores[0]
        for score in scores[1:]:
            back.append((int(one + c > zero + a), int(one + d > zero + b)))
            zero, one = max(zero + a, one + c), max(zero + b, one + d) + score
        labels = [int(one > zero)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def learn(self, blocks: list[Block], labels: list[int], rate: float) -> None:
        """One gradient step on the log-likelihood of a page's labels (forward and backward sums)."""
        scores, follows, n = self.scores(blocks), self.follows, len(blocks)
        forward, backward = [(0.0, scores[0])], [(0.0, 0.0)]
        for score in scores[1:]:
            zero, one = forward[-1]
            forward.append((_add(zero + follows[0][0], one + follows[1][0]), _add(zero + follows[0][1], one + follows[1][1]) + score))
        for score in reversed(scores[1:]):
            zero, one = backward[-1]
            backward.append((_add(follows[0][0] + zero, follows[0][1] + score + one), _add(follows[1][0] + zero, follows[1][1] + score + one)))
        backward.reverse()
        total = _add(*forward[-1])
        change = [[0.0, 0.0], [0.0, 0.0]]
        for k in range(1, n):
            change[labels[k - 1]][labels[k]] += 1
            for i in (0, 1):
                for j in (0, 1):
                    change[i][j] -= math.exp(forward[k - 1][i] + follows[i][j] + j * scores[k] + backward[k][j] - total)
        for block, label, ahead, behind in zip(blocks, labels, forward, backward, strict=True):
            step = rate * (label - math.exp(ahead[1] + behind[1] - total))
            for name in block.features:
                self.weights[name] = self.weights.get(name, 0.0) * (1 - rate * 1e-3) + step
        for i in (0, 1):
            for j in (0, 1):
                follows[i][j] += rate * change[i][j]


def _add(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high))


def train(pages: list[tuple[str, list[int]]], rounds: int = 12, seed: int = 1) -> ChainField:
    """Fit a field to pages given as HTML and the label of each of their blocks."""
    model, order = ChainField(), random.Random(seed)
    read = [(read_blocks(html), labels) for html, labels in pages]
    for k in range(rounds):
        order.shuffle(read)
        for blocks, labels in read:
            if blocks:
                model.learn(blocks, labels, 0.1 / (1 + k / 4))
    return model


#: names that sites give to the element around their main text, and to what surrounds it
MAIN_NAMES = "content post entry article story main body text page single prose markdown copy".split()
SIDE_NAMES = {
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs toolbar topbar tabs pagination pager skip".split(),
    "head": "header masthead branding logo site top hero".split(),
    "foot": "footer foot bottom copyright legal colophon".split(),
    "side": "sidebar aside widget rail secondary related recommended trending popular more archive tags".split(),
    "note": "cookie cookies consent notice banner alert popup modal gdpr privacy overlay message".split(),
    "advert": "ad ads advert advertisement sponsored sponsor promo promotion banner commercial partner".split(),
    "form": "form login search subscribe newsletter signup contact register".split(),
    "comments": "comments comment reply replies respond discussion disqus reader feedback".split(),
    "share": "share sharing social follow buttons meta byline".split(),
}
SIDE_TAGS = {"menu": "nav", "head": "header", "foot": "footer", "side": "aside", "form": "form"}


def labelled_pages(n: int, seed: int = 7) -> list[tuple[str, list[int]]]:
    """Made-up pages in many layouts with a label for each block, 1 for main text.

    Their words mean nothing, so that only markup and the shape of the text can be learned.
    """
    pick = random.Random(seed)
    return [_page(pick) for _ in range(n)]


def _page(pick: random.Random) -> tuple[str, list[int]]:
    html, labels = [], []

    def words(low: int, high: int) -> str:
        made = ["".join(pick.choices("abdeilmnorstu", k=pick.randint(1, 9))) for _ in range(pick.randint(low, high))]
        return " ".join(made) + pick.choice([".", ".", ".", "", "?", " |"])

    def add(label: int, tag: str, text: str) -> None:
        html.append(f"<{tag}>{text}</{tag}>")
        labels.append(label)

    def named(names: list[str]) -> str:
        name = pick.choice(names) + pick.choice(["", "", "", "-" + pick.choice(["wrap", "box", "inner", "area", "list"])])
        return f' {pick.choice(["class", "class", "id"])}="{name}"'

    def side(kind: str) -> None:
        tag = SIDE_TAGS.get(kind, "div") if pick.random() < 0.6 else pick.choice(["div", "section", "div"])
        html.append(f"<{tag}{named(SIDE_NAMES[kind]) if tag in ('div', 'section') or pick.random() < 0.4 else ''}>")
        for _ in range(pick.randint(1, 5)):
            if kind in ("menu", "side", "share") and pick.random() < 0.8:
                add(0, "li", f'<a href="#">{words(1, 6)}</a>')
            elif pick.random() < 0.3:
                html.append(words(1, 30))
                labels.append(0)
                html.append("<br>")
            else:
                add(0, pick.choice(["p", "p", "div", "h3", "label"]), words(1, 60 if kind == "comments" else 25))
        html.append(f"</{tag}>")

    def maybe(kinds: str, chance: float = 0.5) -> None:
        for kind in kinds.split():
            if pick.random() < chance:
                side(kind)

    maybe("note head menu advert side")
    tag = pick.choice(["article", "article", "main", "div", "section", "div"])
    html.append(f"<{tag}{named(MAIN_NAMES) if tag in ('div', 'section') or pick.random() < 0.3 else ''}>")
    add(1, "h1", words(1, 12))
    for _ in range(pick.randint(1, 14)):
        kind = pick.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td", "figcaption", "div"])
        link = f' <a href="#">{words(1, 3)}</a>' if pick.random() < 0.15 else ""
        add(1, kind, words(1, pick.choice([3, 20, 80])) + link)
        if pick.random() < 0.05:
            side(pick.choice(["advert", "share", "form", "side", "note"]))
    maybe("share comments", 0.2)
    html.append(f"</{tag}>")
    maybe("comments side share form advert foot")
    return "".join(html), labels


def main_text(pages: DataFrame, model: ChainField | None = None) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    ``pages`` needs ``page_id``, ``url`` and ``html``.  White space within a block becomes one space, and
    blocks are joined by one.  NULL and empty pages, and pages without main text, give an empty text.
    Without ``model``, one is trained on :func:`labelled_pages`.
    """
    field_ = model or train(labelled_pages(600))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column(2).to_pylist():
                blocks = read_blocks(html)
                texts.append(" ".join([x.text for x, label in zip(blocks, field_.decode(blocks), strict=True) if label]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )
