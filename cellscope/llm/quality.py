"""Document quality by a conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.text import slices, word_hashes

#: Labelled documents to learn from, at most.
TRAINING_ROWS = 3_000
STEPS = 80

_KINDS = np.zeros((4, 256), np.int64)  # capitals, digits, marks; letters of any alphabet
_KINDS[0, 65:91] = _KINDS[1, 48:58] = 1
_KINDS[2, [i for i in range(33, 127) if not chr(i).isalnum()]] = 1
_KINDS[3, [*range(65, 91), *range(97, 123), *range(128, 256)]] = 1


@dataclass
class Lines:
    """Lines with text: their features, their bytes, and where each document's lines begin."""

    features: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray


def read_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Measure each line, and the lines before and after it in the same text."""
    bounds = np.unique(np.concatenate((np.flatnonzero(data == 10) + 1, offsets)))
    words, firsts = word_hashes(data, bounds)
    kept = np.flatnonzero(np.diff(firsts) > 0)
    starts = np.searchsorted(bounds[:-1][kept], offsets)
    if not len(kept):
        return Lines(np.zeros((0, 28)), np.zeros(0), starts)
    size = np.diff(bounds)[kept].astype(float)
    capitals, digits, marks, letters = (np.add.reduceat(kind[data], bounds[:-1])[kept] for kind in _KINDS)
    mark = _KINDS[2][data]
    runs = np.add.reduceat(mark * np.append(mark[1:], 0), bounds[:-1])[kept]
    count = np.diff(firsts)[kept].astype(float)
    line = np.repeat(np.arange(len(kept)), np.diff(firsts)[kept])
    again = np.append(False, (words[1:] == words[:-1]) & (line[1:] == line[:-1]))
    repeats = np.bincount(line, again, len(kept))
    own = np.stack([
        capitals / np.maximum(letters, 1), digits / size, marks / size, runs / size, letters / size, repeats / count,
        np.minimum(size / count / 10, 3), np.log(size) / 10, marks / count], axis=1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(starts))
    same = (text[1:] == text[:-1])[:, None]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    return Lines(np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1), size, starts)


def marginals(scores: np.ndarray, moves: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each pair of neighbouring states.

    scores are log-odds for good, moves the log-weights of (state, next state). Forward and
    backward sums run over all texts at once, line by line.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = starts[:-1][order], lengths[order]
    active = [int(np.searchsorted(-lengths, -t, "left")) for t in range(int(lengths.max(initial=0)))]
    local = 1 / (1 + np.exp(np.clip(np.stack([scores, -scores], axis=1), -30, 30)))
    weight = np.exp(moves)
    forward, backward = local.copy(), np.full((len(scores), 2), 0.5)
    for t, n in enumerate(active[1:], 1):
        at = first[:n] + t
        ahead = forward[at - 1] @ weight * local[at]
        forward[at] = ahead / ahead.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        behind = local[at] * backward[at]
        both = forward[at - 1][:, :, None] * weight * behind[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        behind = behind @ weight.T
        backward[at - 1] = behind / behind.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


@dataclass
class QualityModel:
    weights: np.ndarray
    moves: np.ndarray
    slope: float
    middle: float

    def good_share(self, lines: Lines) -> np.ndarray:
        """Expected share of each text's bytes that lie in good lines; 0 for texts without words."""
        good, _ = marginals(lines.features @ self.weights, self.moves, lines.starts)
        total, part = (np.append(0, np.cumsum(x))[lines.starts] for x in (lines.sizes, lines.sizes * good))
        return np.diff(part) / np.maximum(np.diff(total), 1)

    def scores(self, lines: Lines) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.good_share(lines) - self.middle), -30, 30)))


def train(texts: pa.Array, quality: np.ndarray) -> QualityModel:
    """Fit the field to texts marked 1 (good) or 0; every line of a text takes its mark.

    Weights follow the gradient of the labels' likelihood, less a penalty on their squares. A
    logistic curve over the share of good text then maps documents to scores.
    """
    parts = [read_lines(data, offsets) for _, _, data, offsets in slices(texts)]
    if not parts:
        return QualityModel(np.zeros(28), np.zeros((2, 2)), 1.0, 0.0)
    ends = np.cumsum([0, *(len(p.sizes) for p in parts)])
    starts = np.concatenate([p.starts[:-1] + at for p, at in zip(parts, ends, strict=False)] + [ends[-1:]])
    lines = Lines(np.concatenate([p.features for p in parts]), np.concatenate([p.sizes for p in parts]), starts)
    counts = np.diff(starts)
    mark = np.repeat(quality, counts).astype(float)
    balance = np.where(quality == 1, 0.5 / max(1e-9, quality.mean()), 0.5 / max(1e-9, 1 - quality.mean()))
    each = np.repeat(balance / np.maximum(counts, 1), counts)  # long texts weigh no more than short ones
    model = QualityModel(np.zeros(lines.features.shape[1]), np.zeros((2, 2)), 10.0, 0.5)
    neighbours = np.maximum(counts - 1, 0)
    observed = np.diag([neighbours[quality == 0].sum(), neighbours[quality == 1].sum()]).astype(float)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (model.weights, model.moves)]
    for step in range(1, STEPS + 1):
        good, pairs = marginals(lines.features @ model.weights, model.moves, starts)
        slopes = (lines.features.T @ (each * (mark - good)) / len(counts) - 1e-4 * model.weights,
                  (observed - pairs) / max(1, observed.sum()) - 0.1 * model.moves)
        for w, g, m in zip((model.weights, model.moves), slopes, moments, strict=True):
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.01 * (g * g - m[1])
            w += 0.1 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    share = model.good_share(lines)
    if 0 < quality.mean() < 1:
        order = np.argsort(share)
        wrong = np.concatenate(([0], np.cumsum(quality[order] == 1))) + np.concatenate((np.cumsum((quality[order] == 0)[::-1])[::-1], [0]))
        edges = np.concatenate(([0.0], (share[order][1:] + share[order][:-1]) / 2, [1.0]))
        model.middle = float(np.median(edges[wrong == wrong.min()]))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on at most rows documents of docs (doc_id, text, ...) that labels (doc_id, quality, ...) marks.

    They are picked by a hash of doc_id, and only this bounded sample is broadcast and reaches
    the driver. NULL labels and texts are passed over.
    """
    place = F.xxhash64("doc_id")
    chosen = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality")).orderBy(place, "doc_id").limit(rows)
    sample = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = sample.orderBy(place, "doc_id", "text").limit(rows).select("text", "quality").toArrow()
    return train(sample["text"].combine_chunks(), sample["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return (doc_id, quality_score) for each row of docs (doc_id, text, ...), over whole texts.

    Scores run from 0 to 1, and 0.5 or more means good. NULL texts and texts without words get the lowest.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:stop], pa.array(model.scores(read_lines(data, offsets)))], ["doc_id", "quality_score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, quality_score double")
