"""Main-text extraction with a linear-chain conditional random field over a page's leaf blocks.

Each block is scored from its ancestors' tags and region names and from its text features.
Transition scores account for neighbouring blocks, so a one-word paragraph inside an article is kept
while a long one between menus is dropped. Viterbi decoding labels all blocks of a page jointly.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm import crf
from kerbline.llm.arrays import iter_chunks
from kerbline.llm.corpus import or_empty, collect_training_sample
from kerbline.llm.web.blocks import Block, extract_leaf_blocks
from kerbline.llm.web.layouts import LabelledPage, generate_synthetic_pages

_CHUNK_BYTES = 2 << 20
_STEPS = 300
_PAGES_PER_STEP = 32
_LEARNING_RATE = 0.2
_WEIGHT_DECAY = 0.002


@dataclass(frozen=True)
class Extractor:
    """A CRF model. ``columns`` maps features to indices in ``weights``, their main-text scores."""

    columns: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def main_texts(self, pages: Sequence[str]) -> list[str]:
        """Return the main-text blocks of each page, joined by spaces."""
        parsed = [extract_leaf_blocks(html) for html in pages]
        texts = [""] * len(pages)
        # Bucket pages by length before decoding to minimise padding.
        length_buckets = defaultdict(list)
        for row, blocks in enumerate(parsed):
            length_buckets[len(blocks).bit_length()].append(row)
        for rows in length_buckets.values():
            batch = _Batch([parsed[row] for row in rows], self.columns)
            labels = crf.viterbi(batch.scores(self.weights), self.transitions)
            for row, page_labels in zip(rows, labels.T.tolist()):
                texts[row] = " ".join(
                    b.text for b, is_main in zip(parsed[row], page_labels) if is_main
                )
        return texts


class _Batch:
    """Sparse block features as (cell, column) indices over a padded position-by-page grid."""

    def __init__(self, pages: Sequence[Sequence[Block]], columns: Mapping[str, int]):
        block_counts = [len(blocks) for blocks in pages]
        self.filled = np.arange(max(block_counts) + 1)[:, None] < block_counts
        cell_indices, column_indices = [], []
        for page, blocks in enumerate(pages):
            for position, block in enumerate(blocks):
                feature_ids = [
                    columns[name] for name in block.features if name in columns
                ]
                cell_indices += [position * len(pages) + page] * len(feature_ids)
                column_indices += sorted(feature_ids)
        self.cells = np.array(cell_indices, int)
        self.columns = np.array(column_indices, int)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        sums = np.bincount(self.cells, weights[self.columns], self.filled.size)
        main_scores = np.where(
            self.filled, sums.reshape(self.filled.shape), crf.IMPOSSIBLE_SCORE
        )
        return np.stack([np.zeros_like(main_scores), main_scores], axis=1)


def train_extractor(labelled_pages: DataFrame, max_pages: int = 1000) -> Extractor:
    """Train an extractor on pages labelled with ``main_blocks``.

    ``main_blocks`` lists the text of each main-text block, as returned by ``extract_leaf_blocks``.
    At most ``max_pages`` are sampled by hash. Pages with null HTML or labels are excluded.
    """
    columns = ["html", "main_blocks"]
    valid_pages = labelled_pages.dropna(subset=columns)
    return fit_extractor(
        collect_training_sample(
            valid_pages, "page_id", [*map(F.col, columns)], max_pages
        )
    )


def default_extractor(num_pages: int = 1600) -> Extractor:
    """Train an extractor on ``num_pages`` synthetic pages, for use on unlabelled crawls."""
    return fit_extractor(generate_synthetic_pages(num_pages))


def fit_extractor(labelled_pages: Sequence[LabelledPage]) -> Extractor:
    """Fit the CRF by maximum likelihood. With no training pages, the model extracts no text."""
    pages = [
        (extract_leaf_blocks(html), set(main_blocks))
        for html, main_blocks in labelled_pages
    ]
    feature_names = sorted(
        {name for blocks, _ in pages for block in blocks for name in block.features}
    )
    columns = {name: column for column, name in enumerate(feature_names)}
    model = Extractor(columns, np.zeros(len(feature_names)), np.zeros((2, 2)))
    training_batches = []
    for start in range(0, len(pages), _PAGES_PER_STEP):
        batch_pages = pages[start : start + _PAGES_PER_STEP]
        batch = _Batch([blocks for blocks, _ in batch_pages], columns)
        labels = np.zeros(batch.filled.shape, int)
        for page, (blocks, main_blocks) in enumerate(batch_pages):
            labels[: len(blocks), page] = [
                block.text in main_blocks for block in blocks
            ]
        training_batches.append((batch, labels))
    optimiser = crf.Adam([model.weights, model.transitions])
    for step, (batch, labels) in zip(range(_STEPS), cycle(training_batches)):
        score_grad, transition_grad = crf.gradients(
            batch.scores(model.weights), model.transitions, labels
        )
        weight_grad = np.bincount(
            batch.columns, score_grad[:, 1].ravel()[batch.cells], len(feature_names)
        )
        gradients = [weight_grad + _WEIGHT_DECAY * model.weights, transition_grad]
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / _STEPS))
    return model


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add a ``text`` column with the main-text blocks of the full ``html``, space-joined in order.

    The text is empty if ``html`` is null or has no main text. All rows are preserved, including
    duplicates, and any existing ``text`` column is replaced. Does not trigger a shuffle.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(_iter_main_texts(html, extractor), pa.string())

    return pages.withColumn("text", extract(or_empty("html")))


def _iter_main_texts(html: pa.Array, extractor: Extractor) -> Iterator[str]:
    for chunk in iter_chunks([pa.record_batch({"html": html})], "html", _CHUNK_BYTES):
        yield from extractor.main_texts(chunk["html"].to_pylist())
