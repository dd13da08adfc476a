"""The main text of web pages, found by a linear-chain conditional random field.

A page is read as a sequence of leaf blocks: runs of text with no block element
inside.  Each block is described by its ancestors (tags and the words of their
class and id), its own tag, its text and its links.  The field labels the blocks
as article or surroundings; neighbouring labels depend on each other, and the best
sequence is found by Viterbi decoding.  It is trained on labelled pages.
"""

from __future__ import annotations

import html
import random
import re
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.common import append_columns, read_table

# Comments, elements without readable text, and tags; quoted values may hold ">".
HIDDEN = "script|style|noscript|template|textarea|title|svg|iframe|object|select|button"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<({HIDDEN})\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?>"[^"]*"|'[^']*'|[^"'>])*+|[^>]*+)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
BLOCK_TAGS = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# A new one of these ends the one that is still open in the same list or table.
ENDS_OWN_KIND = {"li": {"ul", "ol", "menu"}, "td": {"tr"}, "th": {"tr"}, "tr": {"table"}, "dd": {"dl"}, "dt": {"dl"}}
NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# What the words of a class or id say about an element.
NAMED = {
    "advert": "ad ads advert advertisement banner promo promoted sponsor sponsored",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs toc pagination pager tabs",
    "frame": "header footer masthead copyright colophon bottom topbar",
    "side": "sidebar aside widget related recommended share social trending newsletter subscribe",
    "notice": "cookie cookies consent notice gdpr alert popup modal overlay",
    "reader": "comment comments reply replies discussion disqus respond",
    "article": "article content post entry story main body text prose",
}
NAMED_BY_WORD = {word: kind for kind, words in NAMED.items() for word in words.split()}
HIDDEN_ELEMENT = re.compile(r"\shidden\b(?!\s*=\s*[\"']?until)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
FRAMES = {"in:header", "in:footer"}
ARTICLES = {"in:article", "in:main", "named:article"}
SENTENCE_ENDS = set(".!?:…。！？\"”»)")
BUCKETS = 4096


@dataclass
class Block:
    """A leaf block: the traits of its ancestors, and its text with the length inside links."""

    around: tuple[str, ...]
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    @cached_property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.pieces)).split())


def traits(tag: str, attributes: str) -> tuple[str, ...]:
    out = [f"in:{tag}"]
    if attributes:
        if HIDDEN_ELEMENT.search(attributes):
            out.append("named:hidden")
        for found in NAME.findall(attributes):
            for word in NAME_WORD.findall("".join(found)):
                if word.lower() in NAMED_BY_WORD:
                    out.append(f"named:{NAMED_BY_WORD[word.lower()]}")
    return tuple(out)


def leaf_blocks(page: str) -> list[Block]:
    """The page's blocks that hold text, in order.  Tags may be unclosed or cut off."""
    blocks, stack, at, links = [], [], 0, 0
    block = Block(())

    def add(text: str) -> None:
        if text:
            block.pieces.append(text)
            if links:
                block.linked += len(text)

    for m in TOKEN.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            links = 0 if m[2] else 1
        elif tag in ("br", "img", "input", "wbr") or (m[1] and not tag):
            block.pieces.append(" ")
        elif tag in BLOCK_TAGS:
            blocks.append(block)
            tags = [t for t, _ in stack]
            if m[2]:
                if tag in tags:
                    del stack[len(tags) - 1 - tags[::-1].index(tag) :]
            else:
                if tags and tags[-1] == "p":
                    stack.pop()
                for t in reversed(tags):
                    if t in ENDS_OWN_KIND.get(tag, ()):
                        break
                    if t == tag and tag in ENDS_OWN_KIND:
                        del stack[len(tags) - 1 - tags[::-1].index(tag) :]
                        break
                if tag not in ("hr", "html", "body"):
                    stack.append((tag, traits(tag, m[4])))
            block = Block(tuple(t for _, own in stack for t in own))
    add(page[at:])
    blocks.append(block)
    return [b for b in blocks if any(p and not p.isspace() for p in b.pieces) and b.text]


def features(block: Block, known: dict[tuple[str, ...], list[int]]) -> list[int]:
    """The block's feature numbers; those of equal ancestors are worked out once."""
    around = known.get(block.around)
    if around is None:
        own = next((t for t in reversed(block.around) if t.startswith("in:")), "in:none")
        # An article's own header is not the site's: what a header lies in counts.
        nested = {f"{own}/{b}:{i > 0}:{not ARTICLES.isdisjoint(block.around[:i])}" for i, b in enumerate(block.around) if b in FRAMES}
        around = [number(t) for t in {*block.around, *nested, f"own:{own}", "always"}]
        if len(known) < 10_000:
            known[block.around] = around
    size, text = sum(map(len, block.pieces)), block.text
    marks = min(3, sum(map(text.count, ",.;")))
    return around + [
        number(f"size:{min(size, 999).bit_length()}"),
        number(f"linked:{4 * block.linked // max(1, size)}"),
        number(f"marks:{marks}"),
        number(f"ends:{text[-1] in SENTENCE_ENDS}"),
        number(f"sign:{any(c in text for c in '©|»›')}"),
    ]


def number(name: str) -> int:
    """A feature's place in the weight table, by a fixed hash of its name."""
    h = 2166136261
    for b in name.encode():
        h = (h ^ b) * 16777619 & 0xFFFFFFFF
    return (h ^ (h >> 15)) % BUCKETS


@dataclass
class Field:
    """``weights`` per label and feature, ``moves`` from label to label; label 1 is article text."""

    weights: np.ndarray
    moves: np.ndarray

    def scores(self, rows: list[list[int]]) -> np.ndarray:
        return np.array([self.weights[:, r].sum(axis=1) for r in rows])

    def decode(self, rows: list[list[int]]) -> list[int]:
        """The likeliest labels of a sequence of blocks (Viterbi)."""
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        back, a, b = [], 0.0, 0.0
        for s0, s1 in self.scores(rows).tolist():
            from0, from1 = b + to0 > a + stay0, b + stay1 > a + to1
            a, b = s0 + (b + to0 if from0 else a + stay0), s1 + (b + stay1 if from1 else a + to1)
            back.append((from0, from1))
        label, out = int(b > a), []
        for step in reversed(back):
            out.append(label)
            label = int(step[label])
        return out[::-1]

    def learn(self, rows: list[list[int]], labels: list[int], rate: float) -> None:
        """One gradient step on the log-likelihood of a labelled page."""
        s = self.scores(rows)
        n = len(rows)
        ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
        ahead[0] = s[0]
        for i in range(1, n):
            ahead[i] = s[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + self.moves, axis=0)
            behind[n - 1 - i] = np.logaddexp.reduce(self.moves + s[n - i] + behind[n - i], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        error = np.exp(ahead + behind - total)
        error[np.arange(n), labels] -= 1
        for r, e in zip(rows, error, strict=True):
            self.weights[:, r] -= rate * e[:, None]
        for i in range(1, n):
            both = np.exp(ahead[i - 1][:, None] + self.moves + s[i] + behind[i] - total)
            both[labels[i - 1], labels[i]] -= 1
            self.moves -= rate * both


def train(pages: list[tuple[str, set[str]]], epochs: int = 6, rate: float = 0.1) -> Field:
    """Fit on pages given with the texts of their article blocks."""
    model, known, examples = Field(np.zeros((2, BUCKETS)), np.zeros((2, 2))), {}, []
    for page, article in pages:
        blocks = leaf_blocks(page)
        if blocks:
            examples.append(([features(b, known) for b in blocks], [int(b.text in article) for b in blocks]))
    for epoch in range(epochs):
        for rows, labels in examples:
            model.learn(rows, labels, rate / (1 + epoch))
    return model


def labelled_pages(count: int = 800, seed: int = 5) -> list[tuple[str, set[str]]]:
    """Training pages written from the common ways to lay out an article, with its texts."""
    rng, serial = random.Random(seed), iter(range(10**9))

    def words(low: int, high: int) -> str:
        return " ".join([f"w{next(serial)}", *("x" * rng.randint(1, 9) for _ in range(rng.randint(low, high) - 1))])

    def sentences(low: int, high: int) -> str:
        """Words with the marks of written prose."""
        parts = words(low, high).split()
        return " ".join(w + (rng.choice(",.;") if rng.random() < 0.12 else "") for w in parts[:-1]) + f" {parts[-1]}" + rng.choice("....!?:")

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/">{words(1, 4)}</a></li>' for _ in range(n)) + "</ul>"

    def element(choices: list[str], inner: str) -> str:
        opening = rng.choice(choices)
        return f"<{opening}>{inner}</{opening.split()[0]}>"

    def around(kind: str) -> str:
        some = "".join(f"<p>{sentences(1, 40)}</p>" for _ in range(rng.randint(1, 3)))
        plain = rng.choice([words, sentences])(1, rng.choice([3, 25]))
        return {
            "menu": lambda: element(
                ["nav", "nav", 'div class="menu"', 'div id="navbar"', "header"],
                rng.choice([links(rng.randint(2, 8)), " ".join(f'<a href="/">{words(1, 3)}</a>' for _ in range(rng.randint(1, 6)))]),
            ),
            "head": lambda: element(
                ["header", "header", 'div class="site-header"'],
                rng.choice([f"<h1>{words(1, 4)}</h1>", f"<h1>{words(1, 4)}</h1><p>{plain}</p>", plain, some]),
            ),
            "foot": lambda: element(["footer", 'div id="footer"'], rng.choice([plain, some, links(3), f"© {words(2, 8)}"])),
            "bare": lambda: f"<div>{rng.choice([links(4), '© ' + words(1, 6), ' | '.join(f'<a href=/>{words(1, 3)}</a>' for _ in range(4))])}</div>",
            "advert": lambda: element(['div class="ad"', 'div class="ad-banner"', 'section class="sponsored"'], rng.choice([plain, some])),
            "side": lambda: element(["aside", 'div class="sidebar"', 'div class="related-posts"'], rng.choice([links(4), some, f"<h3>{words(1, 3)}</h3>{links(3)}"])),
            "notice": lambda: element(['div class="cookie-notice"', 'div id="consent"', "dialog"], rng.choice([plain, some])),
            "form": lambda: element(["form"], f"<label>{words(1, 5)}</label><input><p>{words(1, 12)}</p>"),
            "reader": lambda: element(['section class="comments"', 'div id="comments"', 'ol class="comment-list"'], "".join(element(["div", "p", "article class=comment"], words(1, 60)) for _ in range(rng.randint(1, 5)))),
        }[kind]()

    pages = []
    for _ in range(count):
        article: set[str] = set()

        def said(low: int, high: int, write=words, article: set[str] = article) -> str:
            article.add(text := " ".join(write(low, high).split()))
            return text

        body = [f"<h1>{said(1, 12)}</h1>"] if rng.random() < 0.8 else []
        wrapped = rng.random() < 0.85
        if wrapped and body and rng.random() < 0.3:
            body = [f"<header>{body[0]}{rng.choice(['', f'<p>{said(3, 20, sentences)}</p>'])}</header>"]
        for _ in range(rng.randint(1, 14)):
            part = rng.random()
            if part < 0.7:
                body.append(f"<p>{said(1, rng.choice([2, 20, 150]), rng.choice([words, sentences, sentences, sentences]))}</p>")
            elif part < 0.8:
                body.append(f"<h2>{said(1, 8)}</h2>")
            elif part < 0.86:
                body.append("<ul>" + "".join(f"<li>{said(1, 20)}</li>" for _ in range(3)) + "</ul>")
            elif part < 0.92:
                body.append(f"<{(t := rng.choice(['blockquote', 'pre', 'div', 'figcaption']))}>{said(1, 40)}</{t}>")
            elif part < 0.95:
                body.append(f'<p><a href="/">{said(1, 12)}</a></p>')
            else:
                body.append(around(rng.choice(["advert", "side", "form"])))
        if rng.random() < 0.2:
            body.append(around("reader"))
        text = "".join(body)
        named = ["article", "article", "main", 'div class="content"', 'div id="post-body"', "section class=story"]
        if wrapped:
            text = element(rng.choice([named, named, ["div", "div", "section", 'div class="x1"', "td"]]), text)
        before = "".join(around(k) for k in ("notice", "menu", "bare", "head", "advert") if rng.random() < 0.5)
        after = "".join(around(k) for k in ("reader", "side", "form", "advert", "bare", "foot") if rng.random() < 0.45)
        if rng.random() < 0.3:
            before, after = f"<div>{before}", f"{after}</div>"
        pages.append((f"<html><body>{before}{text}{after}</body></html>", article))
    return pages


def extract_text(pages: DataFrame, model: Field, html_col: str = "html", output: str = "text") -> DataFrame:
    """Append the article text of each page, its blocks joined by line breaks.

    The whole page is read.  A null or empty page and one without an article
    give an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(vars(model))

    def start():
        tagger, known = Field(**shared.value), {}

        def main_text(page: str | None) -> str:
            blocks = leaf_blocks(page or "")
            labels = tagger.decode([features(b, known) for b in blocks]) if blocks else []
            return "\n".join(b.text for b, label in zip(blocks, labels, strict=True) if label)

        return lambda column: [pa.array([main_text(p.as_py()) for p in column], pa.string())]

    return append_columns(pages, [html_col], T.StructType([T.StructField(output, T.StringType())]), start)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    found = extract_text(pages, train(labelled_pages()))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
