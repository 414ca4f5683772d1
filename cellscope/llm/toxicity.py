"""Toxic texts by a convolutional classifier over hashed word embeddings."""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.text import slices, word_hashes
from cellscope.operators.lookup import broadcast_if_small

#: Labelled documents, about, that one task learns from before the weights of all tasks are averaged.
TASK_ROWS = 5_000
#: One labelled document in so many sets thresholds instead of weights.
CALIBRATION_PART = 4
#: Bits for hashed ids of labelled documents, 4 MB.
ID_BITS = 1 << 25
#: Outputs are told apart to one part in so many when thresholds are set.
LEVELS = 256
#: Weights are averaged as whole multiples of one part in so many, so that the order of tasks doesn't matter.
FRACTION = 1 << 32
BUCKETS = 1 << 18
DIMENSIONS = 4
WIDTHS = (1, 2, 3)
FILTERS = 4
EPOCHS = 3
#: A word counts as itself and by its first letters, which inflected forms share.
BEGINNINGS = (None, 4, 5, 6)
#: Frequent short words that tell languages apart.
FUNCTION_WORDS = {
    "en": ("the", "of", "and", "is", "was", "with", "that", "this", "from", "are"),
    "de": ("der", "die", "und", "den", "von", "zu", "ist", "mit", "sich", "des"),
    "fr": ("le", "les", "des", "et", "est", "une", "du", "dans", "pour", "avec"),
    "es": ("el", "los", "las", "y", "del", "una", "por", "para", "con", "su"),
}


def _hash_words(words: tuple[str, ...]) -> np.ndarray:
    return word_hashes(np.frombuffer(" ".join(words).encode(), np.uint8), np.array([0, len(" ".join(words))]))[0]


_LANGUAGE_HASHES = [_hash_words(words) for words in FUNCTION_WORDS.values()]


@dataclass
class Words:
    """Words of some texts: the bucket rows of distinct words, each position's word, and where texts begin."""

    buckets: np.ndarray
    place: np.ndarray
    starts: np.ndarray
    language: np.ndarray


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash the words of texts to embedding rows and guess each text's language by its function words."""
    hashes, starts = word_hashes(data, offsets)
    distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    parts = [distinct, *(word_hashes(data, offsets, n)[0][first] + np.uint64(n) for n in BEGINNINGS[1:])]
    counts = [np.add.reduceat(np.append(np.isin(distinct, known)[place], False), starts[:-1]) * (starts[1:] > starts[:-1]) for known in _LANGUAGE_HASHES]
    counts = np.array(counts)
    language = np.where(counts.max(axis=0) > 0, counts.argmax(axis=0), len(counts))
    return Words((np.array(parts) % np.uint64(BUCKETS)).astype(np.int64).T, place, starts, language)


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # bucket x dimension
    filters: list[np.ndarray]  # of each width: place in the window x dimension x filter
    biases: np.ndarray  # width x filter
    output: np.ndarray
    constant: float
    thresholds: np.ndarray  # by language, the last for unknown ones

    def logits(self, words: Words) -> np.ndarray:
        """Raw output for each text."""
        peaks = np.zeros((len(words.starts) - 1, len(WIDTHS) * FILTERS), np.float32)
        some = np.flatnonzero(words.starts[1:] > words.starts[:-1])
        if len(some):
            vectors = self.embeddings[words.buckets].sum(axis=1)
            text = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
            for k, width in enumerate(WIDTHS):
                response = (vectors @ self.filters[k][0])[words.place]
                for j in range(1, width):
                    following = (vectors @ self.filters[k][j])[words.place[j:]]
                    response[:-j or None] += following * (text[j:] == text[:-j])[:, None]
                peaks[some, k * FILTERS : (k + 1) * FILTERS] = np.maximum.reduceat(response, words.starts[some]) + self.biases[k]
        return np.maximum(peaks, 0) @ self.output + self.constant

    def scores(self, words: Words) -> np.ndarray:
        """Scores from 0 to 1, where 0.5 is the threshold of the text's language."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[words.language] - self.logits(words), -30, 30)))


#: A text to learn from: the bucket rows of distinct words, the word at each position, and 1 if it is toxic.
Example = tuple[np.ndarray, np.ndarray, float]


def _examples(words: Words, toxic: np.ndarray, chosen: np.ndarray) -> Iterator[Example]:
    """The chosen texts, without those that have no words."""
    for i in np.flatnonzero(chosen & (np.diff(words.starts) > 0)):
        yield words.buckets, words.place[words.starts[i] : words.starts[i + 1]], float(toxic[i])


def _count(examples: Iterable[Example]) -> np.ndarray:
    """Texts and toxic texts that have each bucket, and in the last row those of all."""
    counts = np.zeros((BUCKETS + 1, 2), np.int64)
    for buckets, place, mark in examples:
        counts[np.append(np.unique(buckets[np.unique(place)]), BUCKETS)] += (1, int(mark))
    return counts


def _first_model(counts: np.ndarray, seed: int = 0) -> ToxicityModel:
    """The model to begin with.

    The first dimension of the embeddings is the excess of a bucket's toxic texts over the
    expected number, in standard deviations. These grow with the number of texts, so beyond
    TASK_ROWS texts they are scaled back to that number. The other dimensions are random.
    """
    rng = np.random.default_rng(seed)
    (seen, bad), (total, toxic) = counts[:-1].T, counts[-1]
    expected = seen * (toxic / max(total, 1))
    model = ToxicityModel(
        rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32),
        [rng.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS],
        np.zeros((len(WIDTHS), FILTERS), np.float32), np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), -1.0,
        np.zeros(len(FUNCTION_WORDS) + 1))
    model.embeddings[:, 0] = (bad - expected) / np.sqrt(expected + 1) / len(BEGINNINGS) * math.sqrt(min(1, TASK_ROWS / max(total, 1)))
    for weights in model.filters:
        weights[:, 0] = np.abs(weights[:, 0]) + 0.2
    return model


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit the model in memory to texts marked 0 or 1; fit_toxicity does the same over tables of any size.

    The embeddings begin with how often words are in toxic texts. Adam then fits all weights
    text by text. Every CALIBRATION_PART-th text is kept apart to set each language's threshold
    between the outputs of its clean and its toxic texts.
    """
    rng = np.random.default_rng(seed)
    apart = np.arange(len(toxic)) % CALIBRATION_PART == CALIBRATION_PART - 1
    groups = [(read_words(data, offsets), toxic[first:stop], apart[first:stop]) for first, stop, data, offsets in slices(texts)]
    examples = [e for words, marks, held in groups for e in _examples(words, marks, ~held)]
    model = _first_model(_count(examples), seed)
    for _ in range(EPOCHS):
        _fit(model, (examples[e] for e in rng.permutation(len(examples))))
    levels = [_levels(model, words)[:, held] for words, _, held in groups]
    _calibrate(model, *np.concatenate([np.zeros((2, 0), int), *levels], axis=1), np.ones(apart.sum(), int), toxic[apart])
    return model


def _fit(model: ToxicityModel, examples: Iterable[Example], rate: float = 0.003) -> None:
    """Improve all weights text by text."""
    weights = [*model.filters, model.biases, model.output]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step, (buckets, place, mark) in enumerate(examples, 1):
        vectors = model.embeddings[buckets[place]].sum(axis=1)
        padded = np.concatenate([vectors, np.zeros((max(WIDTHS) - 1, DIMENSIONS), np.float32)])
        windows = [np.concatenate([padded[j : j + len(vectors)] for j in range(width)], axis=1) for width in WIDTHS]
        responses = [x @ w.reshape(-1, FILTERS) for x, w in zip(windows, model.filters, strict=True)]
        tops = [r.argmax(axis=0) for r in responses]
        peaks = np.concatenate([r[t, np.arange(FILTERS)] for r, t in zip(responses, tops, strict=True)]) + model.biases.ravel()
        active = np.maximum(peaks, 0)
        error = 1 / (1 + np.exp(-np.clip(active @ model.output + model.constant, -30, 30))) - mark
        back = (error * model.output * (peaks > 0)).reshape(len(WIDTHS), FILTERS)
        slopes = [(windows[k][tops[k]] * back[k][:, None]).T.reshape(w.shape) for k, w in enumerate(model.filters)]
        slopes += [back, error * active]
        for w, g, (m, v) in zip(weights, slopes, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-6)
        model.constant -= rate * error
        for k, width in enumerate(WIDTHS):  # words under the peaks learn too
            for j in range(width):
                at = tops[k] + j
                inside = at < len(place)
                change = (model.filters[k][j] * back[k]).T[inside]
                np.subtract.at(model.embeddings, buckets[place[at[inside]]], rate * change[:, None])


def _levels(model: ToxicityModel, words: Words) -> np.ndarray:
    """Language and rounded output of each text."""
    return np.array([words.language, np.rint(model.logits(words) * LEVELS)]).astype(np.int64)


def _calibrate(model: ToxicityModel, language: np.ndarray, level: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> None:
    """Set thresholds by the numbers of texts, and of toxic ones among them, of each language and output."""

    def threshold(rows: np.ndarray) -> float | None:
        x, place = np.unique(level[rows], return_inverse=True)
        bad = np.bincount(place, toxic[rows], len(x))
        good = np.bincount(place, texts[rows], len(x)) - bad
        if bad.sum() < 3 or good.sum() < 3:
            return None
        wrong = np.concatenate(([0], np.cumsum(bad))) + np.concatenate((np.cumsum(good[::-1])[::-1], [0]))
        best = np.flatnonzero(wrong == wrong.min())
        edges = np.concatenate(([x[0] - LEVELS], (x[1:] + x[:-1]) / 2, [x[-1] + LEVELS])) / LEVELS
        widths = np.concatenate(([0], np.diff(x), [0]))
        return float(edges[best[widths[best].argmax()]])

    overall = threshold(np.full(len(level), True))
    overall = 0.0 if overall is None else overall
    for k in range(len(model.thresholds)):
        own = threshold(language == k)
        model.thresholds[k] = overall if own is None else own


def _shared_weights(model: ToxicityModel) -> np.ndarray:
    """The weights other than embeddings, in rows as long as theirs."""
    flat = np.concatenate([*(w.ravel() for w in model.filters), model.biases.ravel(), model.output, [model.constant]])
    return np.append(flat, np.zeros(-len(flat) % DIMENSIONS)).reshape(-1, DIMENSIONS)


def _set_weights(model: ToxicityModel, places: np.ndarray, weights: np.ndarray) -> None:
    """Put rows of weights into the model: embeddings by bucket, after them those of _shared_weights."""
    own = places < BUCKETS
    model.embeddings[places[own]] = weights[own]
    flat = weights[~own][np.argsort(places[~own])].ravel()
    for part in (*model.filters, model.biases, model.output):
        part[...] = flat[: part.size].reshape(part.shape)
        flat = flat[part.size :]
    model.constant = float(flat[0])


def _sums(texts: DataFrame, read: Callable[[Iterator[tuple[Words, np.ndarray, np.ndarray]]], Iterator[np.ndarray]], keys: list[str], values: list[str]) -> np.ndarray:
    """Sum the rows of whole numbers that read makes of each task's texts (text, toxic, apart): columns keys, n and values."""
    names = [*keys, *values]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = ((read_words(data, offsets), batch.column(1).to_numpy()[first:stop], batch.column(2).to_numpy(zero_copy_only=False)[first:stop])
                  for batch in batches for first, stop, data, offsets in slices(batch.column(0)))
        for found in read(groups):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in found.astype(np.int64).T], names)

    found = texts.mapInArrow(rows, ", ".join(f"{name} long" for name in names))
    found = found.groupBy(*keys).agg(F.count("*").alias("n"), *[F.sum(name).alias(name) for name in values]).toArrow()
    return np.array([column.to_numpy() for column in found.columns])


def _mostly_in(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """The rows of docs whose doc_id is in marked, and few others, found without moving texts.

    Hashed ids of marked set bits in a table of fixed size.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS)) + 1  # bitmaps count from 1
    bitmaps = marked.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(bitmaps), F.bitmap_bucket_number(bit) == F.col("bucket"))
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(docs.columns)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on every document of docs (doc_id, text, ...) that labels (doc_id, toxic, ...) marks.

    Documents are dealt to tasks by a hash of doc_id. In each epoch, every task starts from the
    same model and learns from its own documents; a weight's new value is the mean over the tasks that
    changed it. Only sums of the model's size, and counts of outputs, reach the driver. NULL
    labels and texts are passed over.
    """
    marked = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    tasks = max(1, math.ceil(docs.select("doc_id").join(marked, "doc_id").count() / TASK_ROWS))
    some = _mostly_in(docs.where("text IS NOT NULL").select("doc_id", "text"), marked)
    dealt = some.repartition(tasks, "doc_id").join(broadcast_if_small(marked), "doc_id")
    place = F.xxhash64("doc_id")
    texts = dealt.sortWithinPartitions(place, "doc_id", "text", "toxic").select(
        "text", "toxic", (F.pmod(place, F.lit(CALIBRATION_PART)) == 0).alias("apart")).persist(StorageLevel.DISK_ONLY)

    def count(groups: Iterator) -> Iterator[np.ndarray]:
        counts = _count(e for words, toxic, apart in groups for e in _examples(words, toxic, ~apart))
        some = np.flatnonzero(counts[:, 0])
        yield np.column_stack([some, counts[some]])

    places, _, *found = _sums(texts, count, ["place"], ["seen", "bad"])
    counts = np.zeros((BUCKETS + 1, 2), np.int64)
    counts[places] = np.transpose(found)
    model = _first_model(counts)
    for _ in range(EPOCHS if len(places) else 0):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def learn(groups: Iterator, shared=shared) -> Iterator[np.ndarray]:
            own = copy.deepcopy(shared.value)
            _fit(own, (e for words, toxic, apart in groups for e in _examples(words, toxic, ~apart)))
            changed = np.flatnonzero((own.embeddings != shared.value.embeddings).any(axis=1))
            weights = np.concatenate([own.embeddings[changed], _shared_weights(own)])
            places = np.append(changed, BUCKETS + np.arange(len(weights) - len(changed)))
            yield np.column_stack([places, np.rint(weights * FRACTION).astype(np.int64)])

        places, n, *sums = _sums(texts, learn, ["place"], [f"weight_{i}" for i in range(DIMENSIONS)])
        _set_weights(model, places, np.transpose(sums / n / FRACTION))
        shared.unpersist()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(groups: Iterator) -> Iterator[np.ndarray]:
        for words, toxic, apart in groups:
            yield np.column_stack([*_levels(shared.value, words), toxic])[apart]

    language, level, n, toxic = _sums(texts, judge, ["language", "level"], ["toxic"])
    _calibrate(model, language, level, n, toxic)
    texts.unpersist()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, toxicity) for each row of docs (doc_id, text, ...), over whole texts.

    toxicity runs from 0 to 1, and 0.5 or more means toxic. NULL and empty texts get the score
    of a text in which no filter finds anything.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size, about 4 MB

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in slices(batch.column(1)):
                scores = shared.value.scores(read_words(data, offsets)).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:stop], pa.array(scores)], ["doc_id", "toxicity"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, toxicity double")


def keep_clean(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of docs (text, ...) that the model does not find toxic, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in slices(batch.column(place)):
                yield batch.slice(first, stop - first).filter(pa.array(shared.value.scores(read_words(data, offsets)) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
