"""Main text of web pages, chosen by a recurrent block labeller.

A page is read as a sequence of leaf blocks. A bidirectional LSTM sees for each block the
names of the elements around it, its words and its length, and labels it in the light of all
blocks before and after it. Blocks labelled as main text make up the result.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from audience_analytics.llm.html_blocks import Block, leaf_blocks
from audience_analytics.llm.page_layouts import make_layout
from audience_analytics.llm.text import filled, slices

PATH_WIDTH, WORD_WIDTH, HIDDEN = 256, 64, 20
# Pages whose blocks fill the training layouts, characters taken of each, layouts made.
SAMPLED_PAGES, SAMPLED_CHARS, LAYOUTS = 200, 4000, 2500
BATCH_PAGES = 50


@lru_cache(maxsize=100_000)
def _path_places(path: frozenset[str]) -> tuple[int, ...]:
    """Two places of the path vector for each element name, so that few names share both."""
    return tuple(crc32(f"{turn}{name}".encode()) % PATH_WIDTH for name in path for turn in "ab")


class WordPlaces(dict):
    """Places of words in the word vector, worked out once for each word that is remembered."""

    most = 500_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        place = self[word] = crc32(word.lower().encode()) % WORD_WIDTH
        return place


_word_places = WordPlaces()


def page_features(blocks: list[Block]) -> np.ndarray:
    """One row per block: hashed path, hashed words as shares, length and share of links."""
    features = np.zeros((len(blocks), PATH_WIDTH + WORD_WIDTH + 3), np.float32)
    for row, block in zip(features, blocks, strict=True):
        row[list(_path_places(block.path))] = 1
        places = [_word_places[word] for word in block.text.split()]
        row[PATH_WIDTH:-3] = np.bincount(places, minlength=WORD_WIDTH) / len(places)
        row[-3:] = np.log1p(len(block.text)) / 8, block.in_links / len(block.text), block.text[-1] in ".!?"
    return features


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block.

    ``weights`` holds for each direction the input weights, recurrent weights and biases of
    the four gates (input, forget, output, candidate), then the output weights.
    """

    def __init__(self, weights: list[np.ndarray]) -> None:
        self.weights = weights

    @classmethod
    def untrained(cls, inputs: int, hidden: int, seed: int = 0) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        weights = []
        for _ in range(2):
            bias = np.zeros(4 * hidden)
            bias[hidden : 2 * hidden] = 1
            weights += [rng.normal(0, 0.1, (inputs, 4 * hidden)), rng.normal(0, 0.2, (hidden, 4 * hidden)), bias]
        weights.append(rng.normal(0, 0.2, 2 * hidden + 1))
        return cls([w.astype(np.float32) for w in weights])

    @staticmethod
    def _run(x: np.ndarray, real: np.ndarray, wx: np.ndarray, wh: np.ndarray, bias: np.ndarray) -> list[tuple]:
        """States after each step; where a page has ended, the state stays zero."""
        hidden = wh.shape[0]
        h = c = np.zeros((x.shape[1], hidden), np.float32)
        projected = x @ wx + bias
        steps = []
        for t in range(len(x)):
            gates = projected[t] + h @ wh
            i, f, o = (_sigmoid(gates[:, k * hidden : (k + 1) * hidden]) for k in range(3))
            g = np.tanh(gates[:, 3 * hidden :])
            before_h, before_c = h, c
            c = (f * c + i * g) * real[t]
            squashed = np.tanh(c)
            h = o * squashed
            steps.append((i, f, o, g, squashed, before_h, before_c, h))
        return steps

    def scores(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list, np.ndarray]:
        """Probabilities by (step, page) for inputs by (step, page, feature)."""
        ahead = self._run(x, real, *self.weights[:3])
        back = self._run(x[::-1], real[::-1], *self.weights[3:6])
        context = np.concatenate([np.stack([s[-1] for s in ahead]), np.stack([s[-1] for s in back])[::-1]], axis=2)
        return _sigmoid(context @ self.weights[6][:-1] + self.weights[6][-1]), [ahead, back], context

    def gradients(self, x: np.ndarray, real: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over the blocks, by back-propagation through time."""
        probability, runs, context = self.scores(x, real)
        error = (probability - target) * real[..., 0] / real.sum()
        output = np.append(np.einsum("tb,tbh->h", error, context), error.sum())
        into = error[..., None] * self.weights[6][:-1]
        hidden = self.weights[1].shape[0]
        result = []
        for direction, steps in enumerate(runs):
            wh = self.weights[3 * direction + 1]
            inputs, mask = (x, real) if direction == 0 else (x[::-1], real[::-1])
            own = into[..., :hidden] if direction == 0 else into[::-1, :, hidden:]
            dh = dc = np.zeros_like(steps[0][-1])
            slopes = np.zeros((len(x), x.shape[1], 4 * hidden), np.float32)
            recurrent = np.zeros_like(wh)
            for t in range(len(x) - 1, -1, -1):
                i, f, o, g, squashed, before_h, before_c, _ = steps[t]
                dh = dh + own[t]
                dc = (dc + dh * o * (1 - squashed**2)) * mask[t]
                gates = [dc * g * i * (1 - i), dc * before_c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)]
                slopes[t] = np.concatenate(gates, axis=1)
                recurrent += before_h.T @ slopes[t]
                dh, dc = slopes[t] @ wh.T, dc * f
            flat = slopes.reshape(-1, 4 * hidden)
            result += [inputs.reshape(-1, x.shape[2]).T @ flat, recurrent, flat.sum(axis=0)]
        return [*result, output]

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of being main text for each block of each page."""
        labels: list[np.ndarray] = [np.empty(0)] * len(pages)
        # Pages of like length share a batch, which is never much larger than its pages.
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        start = 0
        while start < len(order):
            end = start + 1
            while end < len(order) and end - start < 256 and (end - start + 1) * len(pages[order[end]]) <= 20_000:
                end += 1
            x, real = padded([pages[k] for k in order[start:end]])
            probability = self.scores(x, real)[0]
            for column, k in enumerate(order[start:end]):
                labels[k] = probability[: len(pages[k]), column]
            start = end
        return labels


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side as (step, page, feature), and 1 where a page has a block."""
    steps = max(map(len, pages))
    x = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
    real = np.zeros((steps, len(pages), 1), np.float32)
    for column, page in enumerate(pages):
        x[: len(page), column] = page
        real[: len(page), column] = 1
    return x, real


def train_labeller(texts: list[str], layouts: int = LAYOUTS, seed: int = 0) -> BlockLabeller:
    """Train on made-up layouts filled with ``texts``, by Adam with a falling step size."""
    rng = random.Random(seed)
    labeller = BlockLabeller.untrained(PATH_WIDTH + WORD_WIDTH + 3, HIDDEN, seed)
    mean = [np.zeros_like(w) for w in labeller.weights]
    square = [np.zeros_like(w) for w in labeller.weights]
    rounds = layouts // BATCH_PAGES
    for number in range(1, rounds + 1):
        pages = [make_layout(rng, texts) for _ in range(BATCH_PAGES)]
        x, real = padded([page_features([block for block, _ in page]) for page in pages])
        target = np.zeros(real.shape[:2], np.float32)
        for column, page in enumerate(pages):
            target[: len(page), column] = [main for _, main in page]
        rate = 0.02 * (1 - 0.9 * number / rounds)
        for k, slope in enumerate(labeller.gradients(x, real, target)):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope**2
            step = mean[k] / (1 - 0.9**number) / (np.sqrt(square[k] / (1 - 0.99**number)) + 1e-8)
            labeller.weights[k] = (labeller.weights[k] - rate * step).astype(np.float32)
    return labeller


def fit_labeller(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> BlockLabeller:
    """Train a labeller with texts of up to ``SAMPLED_PAGES`` pages, chosen by the hash of their ID.

    Without any text in them, the layouts hold single letters.
    """
    html = F.substring(filled(F.col(html_col)), 1, 20 * SAMPLED_CHARS)
    sample = pages.select(F.xxhash64(id_col).alias("order"), html.alias("html")).orderBy("order", "html").limit(SAMPLED_PAGES)
    texts = [block.text for row in sample.collect() for block in leaf_blocks(row["html"][-SAMPLED_CHARS:])]
    return train_labeller(texts or list("abc"))


def extract_main_text(
    pages: DataFrame,
    labeller: BlockLabeller,
    id_col: str = "page_id",
    html_col: str = "html",
    keep: Sequence[str] = (),
) -> DataFrame:
    """The main text of every page, read from its whole HTML.

    Returns ``<id_col>``, the columns named in ``keep``, and ``main_text``: the main blocks in page order, joined by line feeds.
    Null and empty pages, and pages without a main block, give an empty text. Repeated rows
    are read one by one, other columns are ignored, an empty table gives an empty result.
    """
    weights = pages.sparkSession.sparkContext.broadcast(labeller.weights)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = BlockLabeller(weights.value)
        for batch in batches:
            for rows in slices(batch, 4 << 20):
                blocks = [leaf_blocks(html) for html in rows.column(1).to_pylist()]
                labels = own.label([page_features(page) for page in blocks])
                texts = [
                    "\n".join(block.text for block, main in zip(page, label, strict=True) if main >= 0.5)
                    for page, label in zip(blocks, labels, strict=True)
                ]
                yield pa.record_batch([*rows.columns[:1], *rows.columns[2:], pa.array(texts, pa.string())], names)

    rows = pages.select(id_col, filled(F.col(html_col)).alias("html"), *keep)
    kept = [field for position, field in enumerate(rows.schema.fields) if position != 1]
    schema = StructType([*kept, StructField("main_text", StringType())])
    names = schema.names
    return rows.mapInArrow(extract, schema)
