"""Main text of web pages: a recurrent network labels every block in the context of its page.

A page is cut into blocks, the leaves of its element tree that hold text. A bidirectional LSTM reads them
in order, each as a vector of its tag path and a hashed bag of its words, and tells which belong to
the main text. It learns from layouts whose labels are known by construction: texts of sampled pages are
set into the containers that sites commonly use for articles and for everything around them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.words import Text, text_slices

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S | re.I)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_WORDS = re.compile(r"[a-z]+")
# Elements that stay within a block, and elements without content.
_INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SPACE = re.compile(r"\s+")

PATH, BAG = 96, 24
FEATURES = PATH + BAG + 4
HIDDEN = 16

# Containers of main texts, and of what stands around them, as (tag, class).
_MAIN = [("article", ""), ("main", ""), ("div", "content"), ("div", "post"), ("div", "entry-content"), ("div", "article-body"), ("section", "story"), ("div", "main-content")]
_AROUND = [("nav", ""), ("header", ""), ("footer", ""), ("aside", ""), ("form", ""), ("div", "ad"), ("div", "advert"), ("div", "sidebar"), ("div", "menu"), ("div", "cookie notice"),
           ("div", "banner"), ("div", "comments"), ("section", "comment"), ("div", "related"), ("div", "share social"), ("div", "footer"), ("div", "header"), ("div", "newsletter"),
           ("ul", "nav"), ("div", "notice"), ("div", "breadcrumbs"), ("div", "promo"), ("div", "sponsored")]


def blocks(page: str) -> list[tuple[str, tuple[str, ...], float]]:
    """Text, tag path and share of linked characters of every block, in page order."""
    stack: list[tuple[str, tuple[str, ...]]] = []
    out, parts, linked, at = [], [], 0, 0

    def close() -> None:
        nonlocal parts, linked
        text = _SPACE.sub(" ", "".join(parts)).strip()
        if text:
            out.append((text, tuple(x for tag, names in stack if tag not in _INLINE for x in (tag, *names)), min(1.0, linked / len(text))))
        parts, linked = [], 0

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(html.unescape(page[at:m.start()]))
            linked += len(parts[-1]) if any(tag == "a" for tag, _ in stack) else 0
        at, tag = m.end(), (m[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in _VOID:
            continue
        if tag not in _INLINE:
            close()
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None and not (tag in _INLINE and any(t not in _INLINE for t, _ in stack[depth:])):
                del stack[depth:]
        else:
            if tag not in _INLINE:
                while stack and (stack[-1][0] in _INLINE or stack[-1][0] == "p" or (stack[-1][0] == tag and tag in ("li", "tr", "td", "option"))):
                    stack.pop()
            names = tuple(w for x in _NAMES.findall(m[4] or "") for w in _NAME_WORDS.findall("".join(x).lower()))
            stack.append((tag, names))
    parts.append(html.unescape(page[at:]))
    close()
    return out


def _hash_name(name: str) -> int:
    value = 17
    for c in name:
        value = (value * 31 + ord(c)) % 1_000_003
    return value % PATH


def features(pages: list[list[tuple[str, tuple[str, ...], float]]]) -> np.ndarray:
    """One row per block of all pages."""
    flat = [b for page in pages for b in page]
    out = np.zeros((len(flat), FEATURES), np.float32)
    seen: dict[tuple[str, ...], np.ndarray] = {}
    for i, (_, path, links) in enumerate(flat):
        if path not in seen:
            seen[path] = np.bincount([_hash_name(x) for x in path], minlength=PATH).clip(0, 2) if path else np.zeros(PATH)
        out[i, :PATH] = seen[path]
        out[i, PATH + BAG] = links
    for a in range(0, len(flat), 20_000):
        text = Text(pa.array([b[0] for b in flat[a:a + 20_000]], pa.string()), lower=True)
        owner = np.repeat(np.arange(len(text.n_words)), text.n_words)
        bins = np.bincount(owner * BAG + (text.words() >> np.uint64(40)).astype(np.int64) % BAG, minlength=len(text.n_words) * BAG)
        n = np.maximum(text.n_words, 1)
        out[a:a + len(n), PATH:PATH + BAG] = bins.reshape(-1, BAG) / n[:, None]
        out[a:a + len(n), PATH + BAG + 1] = np.log1p(n) / 4
        out[a:a + len(n), PATH + BAG + 2] = np.diff(text.offsets) / n / 10
    out[:, -1] = 1
    return out


def _padded(x: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as (step, sequence, feature), and where they have a step."""
    n = np.diff(cuts)
    there = np.arange(n.max(initial=0))[:, None] < n
    out = np.zeros((*there.shape, x.shape[1]), x.dtype)
    out.transpose(1, 0, 2)[there.T] = x
    return out, there


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, there: np.ndarray, w: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """One LSTM over all steps. Missing steps leave its state as it is."""
    h = c = np.zeros((x.shape[1], HIDDEN))
    seen, states = np.zeros((*x.shape[:2], HIDDEN)), []
    inputs = x @ w[:FEATURES]
    for t in range(len(x)):
        z = inputs[t] + h @ w[FEATURES:]
        i, f, o = (_sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
        g, m = np.tanh(z[:, 3 * HIDDEN:]), there[t][:, None]
        new = f * c + i * g
        tanh = np.tanh(new)
        if keep:
            states.append((h, c, i, f, o, g, tanh))
        h, c = np.where(m, o * tanh, h), np.where(m, new, c)
        seen[t] = h
    return seen, states


def _slope(x: np.ndarray, there: np.ndarray, w: np.ndarray, states: list, dseen: np.ndarray) -> np.ndarray:
    """Gradient of the LSTM's weights, back through time."""
    dw, dh, dc = np.zeros_like(w), np.zeros(dseen.shape[1:]), np.zeros(dseen.shape[1:])
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, tanh = states[t]
        m = there[t][:, None]
        dh = dh + dseen[t]
        dnew = np.where(m, dc + dh * o * (1 - tanh ** 2), 0)
        dz = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), np.where(m, dh * tanh * o * (1 - o), 0), dnew * i * (1 - g ** 2)], 1)
        dw[:FEATURES] += x[t].T @ dz
        dw[FEATURES:] += h.T @ dz
        dh, dc = np.where(m, dz @ w[FEATURES:].T, dh), np.where(m, dnew * f, dc)
    return dw


class BlockLabeller:
    """Bidirectional LSTM with one output per block: the probability that it is main text."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.weights = [draw.normal(0, 0.1, (FEATURES + HIDDEN, 4 * HIDDEN)) for _ in range(2)] + [draw.normal(0, 0.1, 2 * HIDDEN + 1)]

    def _forward(self, x: np.ndarray, there: np.ndarray, keep: bool = False) -> tuple:
        ahead, s1 = _read(x, there, self.weights[0], keep)
        back, s2 = _read(x[::-1], there[::-1], self.weights[1], keep)
        h = np.concatenate([ahead, back[::-1], np.ones((*there.shape, 1))], 2)
        return _sigmoid(h @ self.weights[2]), h, s1, s2

    def predict(self, x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Probability per block. Pages of similar length are read together."""
        out, n = np.zeros(len(x)), np.diff(cuts)
        order = np.argsort(n, kind="stable")
        order = order[n[order] > 0]
        while len(order):
            part = order[:max(1, min(512, 100_000 // int(n[order[min(511, len(order) - 1)]])))]
            order = order[len(part):]
            rows = np.concatenate([np.arange(cuts[i], cuts[i + 1]) for i in part])
            padded, there = _padded(x[rows], np.concatenate([[0], np.cumsum(n[part])]))
            out[rows] = self._forward(padded, there)[0].T[there.T]
        return out

    def fit(self, x: np.ndarray, cuts: np.ndarray, labels: np.ndarray, steps: int = 90, rate: float = 0.03) -> BlockLabeller:
        padded, there = _padded(x.astype(np.float64), cuts)
        wanted = _padded(labels[:, None].astype(np.float64), cuts)[0][:, :, 0]
        moments = [(0.0, 0.0)] * 3
        for step in range(1, steps + 1):
            p, h, s1, s2 = self._forward(padded, there, keep=True)
            error = np.where(there, p - wanted, 0) / max(there.sum(), 1)
            dh = error[:, :, None] * self.weights[2]
            slopes = [1e-5 * self.weights[0] + _slope(padded, there, self.weights[0], s1, dh[:, :, :HIDDEN]),
                      1e-5 * self.weights[1] + _slope(padded[::-1], there[::-1], self.weights[1], s2, dh[::-1, :, HIDDEN:2 * HIDDEN]), (error[:, :, None] * h).sum((0, 1))]
            for k, slope in enumerate(slopes):
                m, v = moments[k] = 0.9 * moments[k][0] + 0.1 * slope, 0.999 * moments[k][1] + 0.001 * slope ** 2
                self.weights[k] = self.weights[k] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self


def layout(texts: list[str], draw: np.random.Generator) -> tuple[str, list[int]]:
    """A page made of ``texts``, and for each of its blocks whether it is main text."""
    pick = lambda among: among[draw.integers(len(among))]
    words = lambda n: " ".join(pick(texts).split()[:n]) or "x"
    labels: list[int] = []

    def around() -> str:
        tag, name = pick(_AROUND)
        n = int(draw.integers(1, 7))
        labels.extend([0] * n)
        if draw.random() < 0.5:
            inner = "".join(f"<li><a href='#'>{html.escape(words(int(draw.integers(1, 4))))}</a></li>" for _ in range(n))
        else:
            inner = "".join(f"<p>{html.escape(words(int(draw.integers(2, 60))))}</p>" for _ in range(n))
        return f"<{tag} class='{name}'>{inner}</{tag}>"

    before = "".join(around() for _ in range(draw.integers(0, 4)))
    tag, name = pick(_MAIN)
    body = [f"<h1>{html.escape(words(12))}</h1>"] if draw.random() < 0.8 else []
    labels.extend([1] * len(body))
    for text in [pick(texts) for _ in range(1 + min(60, int(draw.exponential(9))))]:
        kind = pick(["p", "p", "p", "p", "li", "h2", "blockquote"])
        body.append(f"<{kind}>{html.escape(text if draw.random() < 0.7 else words(int(draw.integers(1, 20)))) or 'x'}</{kind}>")
        labels.append(1)
        if draw.random() < 0.04:
            body.append(around())
    return f"<body>{before}<{tag} class='{name}'>{''.join(body)}</{tag}>{''.join(around() for _ in range(draw.integers(0, 4)))}</body>", labels


def fit_block_labeller(pages: DataFrame, most_pages: int = 200, layouts: int = 400, seed: int = 5) -> BlockLabeller:
    """Learn from ``layouts`` made of the texts of at most ``most_pages`` pages, chosen by hash."""
    chosen = pages.where("html is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(most_pages)
    sample = pages.join(chosen, "page_id", "left_semi").select("html").limit(most_pages).collect()
    texts = sorted({text for row in sample for text, _, _ in blocks(row.html)}) or ["x"]
    draw = np.random.default_rng(seed)
    made = [(blocks(page), labels) for page, labels in (layout(texts, draw) for _ in range(layouts))]
    made = [(found, labels) for found, labels in made if len(found) == len(labels)]
    cuts = np.concatenate([[0], np.cumsum([len(labels) for _, labels in made])])
    return BlockLabeller().fit(features([found for found, _ in made]), cuts, np.concatenate([labels for _, labels in made]))


def main_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """``page_id``, ``url`` and ``text``: the blocks of the main text, joined by one space, for every row.

    Character references are decoded and white space within a block becomes one space. Pages
    without main text, and NULL pages, have an empty text. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html", 4 << 20):
            found = [blocks(page or "") for page in batch.column("html").to_pylist()]
            cuts = np.concatenate([[0], np.cumsum([len(b) for b in found])])
            main = model.predict(features(found), cuts) >= 0.5
            texts = [" ".join(b[0] for b, m in zip(page, main[a:], strict=False) if m) for page, a in zip(found, cuts[:-1].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(run, "page_id long, url string, text string")


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of ``pages``, and its length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return main_text(pages, fit_block_labeller(pages)).withColumn("n_chars", F.length("text").cast("long"))
