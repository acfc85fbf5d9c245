"""Main text of web pages, by a conditional random field over their blocks.

A page is cut into leaf blocks: runs of text between tags that start a new
line.  A linear-chain conditional random field labels each block as article or
other, from the tags and names of the elements around it and from its text,
and from the label of the block before.  It is trained on pages whose own
markup says where the article is.
"""

from __future__ import annotations

import html
import re
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import sample_by_hash
from quarry.sources.tables import read_table

# Elements whose content is no text of the page.
SILENT = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "select", "object"}
# Elements inside a line of text; all others start a new block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "nobr", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that a new element of the same group ends.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ARTICLE, ASIDE = {"article", "main"}, {"nav", "aside", "footer", "form", "header", "button"}
# Names that pages give to elements around an article and to those around other text.
ARTICLE_NAMES = ["content", "post-body", "entry-content", "article-text", "story", "main-column", "post", "article-body", "body-copy"]
OTHER_NAMES = ["ad", "advert", "banner", "sidebar", "menu", "navbar", "breadcrumb", "header", "footer", "comments", "comment reader", "cookie-notice",
               "notice", "newsletter signup", "social share", "related-links", "promo", "widget", "login form", "copyright", "sponsored", "popup"]

# What pages call the parts of an article that are not its text.
NOT_ARTICLE = {"." + w for w in ("ad", "ads", "advert", "advertisement", "banner", "comment", "comments", "cookie", "newsletter", "notice", "popup",
                                 "promo", "related", "share", "sidebar", "sponsored")}

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
_TAG_WITHOUT_QUOTES = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_TAG_START = re.compile("</?[a-zA-Z]")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[a-z]+")

Block = tuple[str, tuple[str, ...], int]


def page_blocks(page: str) -> list[Block]:
    """Text, path and number of linked characters of each leaf block, in page order.

    The path holds the tags of all open block elements and, behind dots, the
    words of their class, id and role.
    """
    blocks: list[Block] = []
    path: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    linked, in_link, position = 0, False, 0

    def end_block() -> None:
        nonlocal text, linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            blocks.append((joined, tuple(x for _, names in path for x in names), linked))
        text, linked = [], 0

    def add(part: str) -> None:
        nonlocal linked
        text.append(part)
        linked += len(part) * in_link

    last, tag = page.rfind(">"), _TAG
    while position < len(page):
        start = page.find("<", position)
        if start != position:
            start = start if start >= 0 else len(page)
            add(page[position:start])
            position = start
            continue
        if page.startswith("<!--", position):
            end = page.find("-->", position + 4)
            position = end + 3 if end >= 0 else len(page)
            continue
        if position < last and page.startswith(("<!", "<?"), position):
            position = page.find(">", position) + 1
            continue
        token = tag.match(page, position) if position < last else None
        if token is None and position < last and _TAG_START.match(page, position):
            # A quotation mark without its partner: it was sought to the page's end, and is not sought again.
            tag = _TAG_WITHOUT_QUOTES
            token = tag.match(page, position)
        if token is None:
            add("<")
            position += 1
            continue
        position = token.end()
        name, closing = token[2].lower(), bool(token[1])
        if name in SILENT:
            if not closing and not token[3].endswith("/"):
                end = re.compile(f"</{re.escape(name)}\\s*>", re.I).search(page, position)
                position = end.end() if end else len(page)
            continue
        if name in INLINE:
            in_link = not closing if name == "a" else in_link
            if name == "br":
                text.append(" ")
            continue
        end_block()
        in_link = False
        if closing:
            at = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == name), None)
            if at is not None:
                del path[at:]
        elif name not in VOID:
            if path and (path[-1][0] == "p" or path[-1][0] in CLOSES.get(name, ())):
                path.pop()
            words = {"." + w for found in _NAMES.findall(token[3]) for w in _WORD.findall("".join(found).lower())}
            path.append((name, (name, *sorted(words))))
    end_block()
    return blocks


def block_features(block: Block, place: float) -> list[str]:
    """Names of the features that a block has."""
    text, path, linked = block
    words = text.count(" ") + 1
    return ["bias", *set(path), f"aside {not NOT_ARTICLE.isdisjoint(path)}", f"own {path[-1] if path else ''}", f"words {min(words, 256).bit_length()}", f"links {min(4, 4 * linked // len(text))}",
            f"end {text[-1] if text[-1] in '.!?:' else ''}", f"commas {min(3, text.count(','))}", f"mark {any(c in text for c in '©|»→')}",
            f"place {int(4 * place)}"]


class BlockLabeller:
    """Linear-chain conditional random field with the labels other (0) and article (1)."""

    def __init__(self, weights: dict[str, float], moves: np.ndarray):
        self.weights, self.moves = weights, moves.tolist()

    def labels(self, blocks: list[Block]) -> list[int]:
        """The most probable labels of a page's blocks (Viterbi)."""
        (stay_0, to_1), (to_0, stay_1) = self.moves
        other, article, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            value = sum(self.weights.get(f, 0.0) for f in block_features(block, i / len(blocks)))
            if i:
                back.append((int(article + to_0 > other + stay_0), int(article + stay_1 > other + to_1)))
                other, article = max(other + stay_0, article + to_0), max(other + to_1, article + stay_1)
            article += value
        found = [int(article > other)] if blocks else []
        for step in reversed(back):
            found.append(step[found[-1]])
        return found[::-1]


def fit_labeller(pages: list[tuple[list[Block], list[int]]], rounds: int = 150, penalty: float = 0.02) -> BlockLabeller:
    """Maximise the conditional likelihood of the labels by gradient ascent over all pages at once."""
    names: dict[str, int] = {}
    rows = [[[names.setdefault(f, len(names)) for f in block_features(b, i / len(blocks))] for i, b in enumerate(blocks)] for blocks, _ in pages]
    longest = max(map(len, rows), default=0)
    if not longest:
        return BlockLabeller({}, np.zeros((2, 2)))
    flat = np.array([f for page in rows for block in page for f in block])
    sizes = np.array([len(block) for page in rows for block in page])
    at_page = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    at_step = np.concatenate([np.arange(len(r)) for r in rows])
    inside = np.zeros((longest, len(rows)), bool)
    inside[at_step, at_page] = True
    truth = np.zeros((longest, len(rows)), np.int64)
    truth[at_step, at_page] = np.concatenate([labels for _, labels in pages])
    both = inside[1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[:-1][both], truth[1:][both]), 1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    speed = [np.full(len(names), 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(rounds):
        value = np.zeros((longest, len(rows), 2))
        value[at_step, at_page, 1] = np.bincount(owner, weights[flat], len(sizes))
        ahead, behind = value.copy(), np.zeros_like(value)
        for t in range(1, longest):
            ahead[t] += np.where(inside[t][:, None], np.logaddexp(ahead[t - 1][:, :1] + moves[0], ahead[t - 1][:, 1:] + moves[1]), 0)
        for t in range(longest - 2, -1, -1):
            later = value[t + 1] + behind[t + 1]
            behind[t] = np.where(inside[t + 1][:, None], np.logaddexp(moves[:, 0] + later[:, :1], moves[:, 1] + later[:, 1:]), 0)
        total = np.logaddexp(ahead[0, :, 0] + behind[0, :, 0], ahead[0, :, 1] + behind[0, :, 1])
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total)
        error = (truth - chance)[at_step, at_page]
        pair = np.exp(ahead[:-1, :, :, None] + moves + (value + behind)[1:, :, None, :] - total[:, None, None])
        slopes = (np.bincount(flat, error[owner], len(names)) - penalty * weights, seen - pair[both].sum(0) - penalty * moves)
        for target, slope, size in zip((weights, moves), slopes, speed):
            size += slope ** 2
            target += 0.5 * slope / np.sqrt(size)
    return BlockLabeller({name: float(weights[i]) for name, i in names.items()}, moves)


def own_labels(blocks: list[Block]) -> list[int]:
    """Labels by the page's own markup: inside an article element, and not inside a menu, a form, comments, an advert or the like."""
    def label(path: tuple[str, ...]) -> int:
        start = next((i for i, name in enumerate(path) if name in ARTICLE), None)
        if start is None or ASIDE & set(path):
            return 0
        below = next((i for i in range(start + 1, len(path)) if path[i][0] != "."), len(path))
        return int(not NOT_ARTICLE & set(path[below:]))

    return [label(path) for _, path, _ in blocks]


def training_pages(pages: list[str], seed: int = 11) -> Iterator[tuple[list[Block], list[int]]]:
    """Each page with an article in three forms, so that the model also learns names and texts.

    The first is the page as it is.  The second has adverts, comments and the
    like between the blocks of its article.  In the third, only their names
    tell the elements around article and other blocks apart.
    """
    choice = random.Random(seed)

    def aside(blocks: list[Block], around: tuple[str, ...]) -> list[tuple[Block, int]]:
        """Texts of the page in an element that is named after what isn't article text."""
        names = tuple("." + w for w in _WORD.findall(choice.choice(OTHER_NAMES)))
        path = (*around, choice.choice(("div", "section", "ul", "p", "aside", "form")), *names, choice.choice(("p", "li", "div")))
        texts = [choice.choice(blocks)[0] for _ in range(choice.choice((1, 1, 2, 4)))]
        return [((t, path, choice.choice((0, 0, len(t)))), 0) for t in texts]

    for page in pages:
        blocks = page_blocks(page)
        labels = own_labels(blocks)
        if not any(labels):
            continue
        frame = ("html", "body", "div") if choice.random() < 0.5 else ("html", "body")
        container = ("div", *("." + w for w in _WORD.findall(choice.choice(ARTICLE_NAMES))))
        mixed: list[tuple[Block, int]] = []
        fresh: list[tuple[Block, int]] = []
        for block, label in zip(blocks, labels):
            text, path, linked = block
            mixed.append((block, label))
            if label:
                inner = choice.choice(((path[-1],), (path[-1],), (path[-1],), ("ul", "li"), ("blockquote",), ("h2",)))
                fresh.append(((text, (*frame, *container, *inner), linked), 1))
                if choice.random() < 0.3:
                    mixed += aside(blocks, path[:-1])
                if choice.random() < 0.2:
                    fresh += aside(blocks, (*frame, *container))
            else:
                fresh += [((text, *rest), 0) for (_, *rest), _ in aside(blocks, frame)[:1]]
        yield blocks, labels
        for form in (mixed, fresh):
            yield [b for b, _ in form], [label for _, label in form]


#: A small page for tables that hold none with an article element.
PLAIN_PAGE = ("<html><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li></ul></nav><div class='ad'>Buy now.</div>"
              "<article><h1>A heading</h1><p>The first paragraph tells, in a few words, what happened.</p><p>The second one adds more, and then it ends.</p>"
              "</article><footer>&copy; All rights reserved</footer></body></html>")


def fit_page_model(pages: DataFrame, sample_rows: int = 250, html_col: str = "html") -> BlockLabeller:
    """Train on at most ``sample_rows`` pages with an article element, drawn by a hash of their content."""
    known = pages.select(F.col(html_col).alias("html")).where(F.lower("html").contains("<article") | F.lower("html").contains("<main"))
    rows = sorted(r["html"] for r in sample_by_hash(known, sample_rows, "html"))
    return fit_labeller(list(training_pages([PLAIN_PAGE, *rows])))


def main_text(page: Column, model: BlockLabeller) -> Column:
    """Article text of an HTML column: its blocks in page order, joined by line ends.

    White space inside a block becomes one space.  A missing or empty page,
    and one without an article, gives an empty text.
    """
    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        texts = []
        for value in column:
            blocks = page_blocks(value.as_py() or "")
            texts.append("\n".join(b[0] for b, label in zip(blocks, model.labels(blocks)) if label))
        return pa.array(texts, pa.string())

    return extract(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    return pages.select("page_id", "url", main_text(F.col("html"), fit_page_model(pages)).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
