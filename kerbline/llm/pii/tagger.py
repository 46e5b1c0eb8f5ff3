"""A character-level BiLSTM-CRF tagger (Lample et al., 2016), implemented in NumPy.

Each character is tagged with a PII type, or 0 for background. Texts are processed in batches of
overlapping windows. Each character is scored by the window that gives it context on both sides,
and a single Viterbi pass decodes adjacent windows together, so spans can cross window
boundaries.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from kerbline.llm import crf
from kerbline.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    find_item_indices,
    concat_ranges,
)
from kerbline.llm.pii.patterns import KINDS, Span

_EMBEDDING, _HIDDEN, _TAGS = 7, 8, 1 + len(KINDS)
# Each ASCII character has its own code and all others share the last one. Code 0 is padding.
_CHAR_VOCAB_SIZE = 129
_CORE, _MARGIN = 256, 32
_WINDOW_BATCH_SIZE = 512
_TRAINING_WINDOW = 80
_TRAINING_BATCH = 48
_LEARNING_RATE = 0.04


class Tagger(NamedTuple):
    """Model parameters. ``gates`` and ``output`` stack the forward, then the backward weights."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted PII spans for each text."""
        n_windows = np.array([-(-len(text) // _CORE) for text in texts], np.int64)
        # Concatenate the texts, padding each to whole windows and leaving a margin between them.
        offsets = sizes_to_offsets(n_windows * _CORE + _MARGIN) + _MARGIN
        codes = np.zeros(offsets[-1], np.uint8)
        for offset, text in zip(offsets, texts):
            codes[offset : offset + len(text)] = _encode(text)
        starts = (
            offsets[:-1].repeat(n_windows)
            + concat_ranges(np.zeros_like(n_windows), n_windows) * _CORE
        )
        spans_by_text = [[] for _ in texts]
        for tag, start, end in self._tagged_runs(codes, starts):
            row = find_item_indices(offsets, start)
            start = int(start - offsets[row])
            end = min(int(end - offsets[row]), len(texts[row]))
            if start < end:
                spans_by_text[row].append(Span(KINDS[tag - 1], start, end))
        return spans_by_text

    def _tagged_runs(
        self, codes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (tag, start, end) runs, decoding only windows with a tag and their neighbours."""
        has_tag = [
            crf.beats_background(s, self.transitions)
            for s in self._cores(codes, starts)
        ]
        tagged_starts = starts[np.concatenate(has_tag)] if has_tag else starts
        if not len(tagged_starts):
            return
        starts = np.intersect1d(starts, tagged_starts[:, None] + [-_CORE, 0, _CORE])
        scores = np.concatenate(list(self._cores(codes, starts)), axis=2)
        is_sequence_start = np.append(True, np.diff(starts) > _CORE)
        tags = crf.chunked_viterbi(
            scores, self.transitions, is_sequence_start
        ).T.ravel()
        for run_start, run_stop in zip(
            *find_equal_runs(tags, is_sequence_start.cumsum().repeat(_CORE))
        ):
            if tags[run_start]:
                start = starts[run_start // _CORE] + run_start % _CORE
                yield tags[run_start], start, start + run_stop - run_start

    def _cores(self, codes: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        offsets = np.arange(-_MARGIN, _CORE + _MARGIN)[:, None]
        for i in range(0, len(starts), _WINDOW_BATCH_SIZE):
            windows = codes.take(starts[i : i + _WINDOW_BATCH_SIZE] + offsets)
            yield self.scores(windows)[_MARGIN:-_MARGIN]

    def scores(self, codes: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores for ``codes`` of shape (positions, windows).

        If ``cache`` is given, append the activations that ``gradients`` needs to it.
        """
        steps, n_windows = codes.shape
        embedded = self.embedding.take(codes, axis=1)
        # Each step's input is the embedding, the previous hidden state and a 1 for the biases.
        inputs = np.zeros((2, _EMBEDDING + _HIDDEN + 1, n_windows), embedded.dtype)
        inputs[:, -1] = 1
        hidden = inputs[:, _EMBEDDING:-1]
        cell = np.zeros_like(hidden)
        scores = np.zeros((steps, _TAGS, n_windows), embedded.dtype)
        for t in range(steps):
            inputs[0, :_EMBEDDING], inputs[1, :_EMBEDDING] = (
                embedded[:, t],
                embedded[:, -1 - t],
            )
            gates = self.gates @ inputs
            np.tanh(gates, out=gates)
            # The sigmoid is a scaled and shifted tanh, so one call covers all four gates.
            gates[:, _HIDDEN:] += 1
            gates[:, _HIDDEN:] *= 0.5
            candidate, input_gate, forget_gate, output_gate = _split_gates(gates)
            prev_cell, cell = cell, forget_gate * cell
            cell += input_gate * candidate
            tanh_cell = np.tanh(cell)
            if cache is not None:
                cache.append((inputs.copy(), gates, prev_cell, tanh_cell))
            np.multiply(output_gate, tanh_cell, out=hidden)
            forward, backward = self.output @ hidden
            scores[t] += forward
            scores[-1 - t] += backward
        return scores

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> "Tagger":
        """Compute the negative log-likelihood gradients by backpropagation through time."""
        cache = []
        d_scores, d_transitions = crf.gradients(
            self.scores(codes, cache), self.transitions, tags
        )
        inputs, gates, prev_cell, tanh_cell = map(np.stack, zip(*cache))
        candidate, input_gate, forget_gate, output_gate = _split_gates(gates)
        d_output = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_hidden = self.output.mT @ d_output
        dh_dc = output_gate * (1 - tanh_cell**2)
        d_gates = 2 * gates * (1 - gates)
        d_gates[:, :, :_HIDDEN] = 1 - candidate**2
        d_gates *= np.concatenate([input_gate, candidate, prev_cell, tanh_cell], axis=2)
        d_inputs = np.zeros((len(cache) + 1, *inputs.shape[1:]), inputs.dtype)
        d_cell = np.zeros_like(prev_cell[0])
        for t in reversed(range(len(cache))):
            d_hidden[t] += d_inputs[t + 1, :, _EMBEDDING:-1]
            d_cell += d_hidden[t] * dh_dc[t]
            d_gates[t] *= np.concatenate([d_cell, d_cell, d_cell, d_hidden[t]], axis=1)
            d_inputs[t] = self.gates.mT @ d_gates[t]
            d_cell *= forget_gate[t]
        d_embedded = d_inputs[:-1, 0, :_EMBEDDING] + d_inputs[-2::-1, 1, :_EMBEDDING]
        d_embedding_rows = [
            np.bincount(codes.ravel(), d_embedded[:, row].ravel(), _CHAR_VOCAB_SIZE)
            for row in range(_EMBEDDING)
        ]
        return Tagger(
            np.stack(d_embedding_rows),
            (d_gates @ inputs.mT).sum(axis=0),
            (d_output @ (output_gate * tanh_cell).mT).sum(axis=0),
            d_transitions,
        )


def fit_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]], steps: int = 1500
) -> Tagger:
    """Train deterministically on (text, spans) pairs. With no spans, the model tags nothing."""
    rng = np.random.default_rng(0)
    tagger = _init_tagger(rng)
    if not any(spans for _, spans in examples):
        return Tagger(*map(np.zeros_like, tagger))
    codes, tags = _concat_examples(examples)
    # Spans are rare, so sample half the windows around one to offset the class imbalance.
    tagged_positions = np.flatnonzero(tags)
    n_positions = len(codes)
    optimiser = crf.Adam(tagger)
    half_batch = _TRAINING_BATCH // 2
    for step in range(steps):
        positive_starts = rng.choice(tagged_positions, half_batch) - rng.integers(
            _TRAINING_WINDOW, size=half_batch
        )
        starts = np.append(positive_starts, rng.integers(n_positions, size=half_batch))
        positions = (np.arange(_TRAINING_WINDOW)[:, None] + starts) % len(codes)
        grads = tagger.gradients(codes[positions], tags[positions])
        norm = np.sqrt(sum((grad**2).sum() for grad in grads)) + 1e-9
        optimiser.step(
            [grad / norm for grad in grads], _LEARNING_RATE * (1 - step / steps)
        )
    return tagger


def _init_tagger(rng: np.random.Generator) -> Tagger:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    # All digits start with similar embeddings, as do all letters regardless of case.
    class_codes = [
        ord("0" if c.isdigit() else "a" if c.isalpha() else c)
        for c in map(chr, range(128))
    ]
    embedding = sample_normal(1, _EMBEDDING, _CHAR_VOCAB_SIZE)[
        :, [*class_codes, ord("a")]
    ] + sample_normal(0.1, _EMBEDDING, _CHAR_VOCAB_SIZE)
    gates = sample_normal(0.15, 2, 4 * _HIDDEN, _EMBEDDING + _HIDDEN + 1)
    _, _, forget_gate, _ = _split_gates(gates)
    forget_gate[:, :, -1] = 0.75
    return Tagger(
        embedding,
        gates,
        sample_normal(0.1, 2, _TAGS, _HIDDEN),
        2 * np.eye(_TAGS, dtype="f4"),
    )


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[..., start : start + _HIDDEN, :]
        for start in range(0, 4 * _HIDDEN, _HIDDEN)
    ]


def _encode(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), _CHAR_VOCAB_SIZE - 1
    )


def _concat_examples(
    examples: Sequence[tuple[str, Sequence[Span]]],
) -> list[np.ndarray]:
    """Concatenate the examples' codes and tags, padding each with 1 to ``_MARGIN`` zeros."""
    parts = []
    for i, (text, spans) in enumerate(examples):
        part = np.zeros((2, len(text) + max(1, _MARGIN >> i % 8)), np.uint8)
        part[0, : len(text)] = _encode(text)
        for kind, start, end in spans:
            part[1, start : min(end, len(text))] = 1 + KINDS.index(kind)
        parts.append(part)
    return list(np.concatenate(parts, axis=1))
