"""Text classifiers on averaged vectors of hashed words and byte n-grams.

Every feature of a text is hashed to a bucket and every bucket has a learned
vector. A text is the average of its features' vectors, and a linear softmax
over that average gives the probability of each class. Training is stochastic
gradient descent in NumPy on a bounded sample of labelled texts. As both steps
are linear up to the softmax, scoring adds up one number per feature and class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.shipping import ship_by_value
from fundscope.llm.text_arrays import TextChunk, Words, shingle_hashes, sums_by_document, text_chunks, words_of

ship_by_value(__name__)


@dataclass(frozen=True)
class Features:
    """What a text is described by. Each kind of feature is averaged on its own, then the kinds are."""

    byte_sizes: tuple[int, ...] = (3, 4, 5)
    word_sizes: tuple[int, ...] = ()
    repeats: bool = False  # how far back each word occurred last
    lower: bool = False
    bits: int = 16


def _repeat_distances(words: Words) -> np.ndarray:
    """The base-2 logarithm of the number of words since the same word, 63 at its first occurrence in a document."""
    document = words.document()
    order = np.lexsort((words.hash, document))
    same = (words.hash[order][1:] == words.hash[order][:-1]) & (document[order][1:] == document[order][:-1])
    out = np.full(len(order), 63, np.uint32)
    out[order[1:][same]] = np.log2(order[1:][same] - order[:-1][same]).astype(np.uint32)
    return out


def feature_kinds(chunk: TextChunk, spec: Features) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature: the buckets in text order and each document's range of them."""
    chunk = chunk.lower() if spec.lower else chunk
    shift, lengths = np.uint32(32 - spec.bits), np.diff(chunk.offsets)
    rolling = chunk.data.astype(np.uint32) + np.uint32(1)
    for size in range(2, max(spec.byte_sizes, default=0) + 1):
        rolling = rolling[:-1] * np.uint32(0x01000193) + chunk.data[size - 1:] + np.uint32(1)
        if size in spec.byte_sizes:
            inside = np.ones(len(rolling), bool)
            for back in range(1, size):
                at = chunk.offsets[1:] - back
                inside[at[(at >= 0) & (at < len(rolling))]] = False
            offsets = np.concatenate(([0], np.cumsum(np.maximum(lengths - size + 1, 0))))
            yield (rolling[inside] * np.uint32(0x9E3779B1) + np.uint32(size)) >> shift, offsets
    if spec.word_sizes or spec.repeats:
        words = words_of(chunk)
        for size in spec.word_sizes:
            hashes, first = shingle_hashes(words, size)
            yield (hashes >> np.uint64(64 - spec.bits)).astype(np.uint32), np.searchsorted(first, words.offsets)
        if spec.repeats:
            yield _repeat_distances(words), words.offsets


def text_bags(spec: Features):
    """An Arrow UDF: the distinct buckets of a text and their weights, which add up to 1 (none for an empty text)."""

    def bags(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids, weights = [], []
            for chunk in text_chunks(texts):
                kinds = list(feature_kinds(chunk, spec))
                for i in range(chunk.last - chunk.first):
                    total = np.zeros(1 << spec.bits)
                    for buckets, offsets in kinds:
                        if own := int(offsets[i + 1] - offsets[i]):
                            total += np.bincount(buckets[offsets[i]:offsets[i + 1]], minlength=len(total)) / own
                    ids.append(np.flatnonzero(total).astype(np.int32))
                    weights.append((total[ids[-1]] / len(kinds)).astype(np.float32))
            yield pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float32()))],
                                             ["ids", "weights"])

    return F.arrow_udf(bags, "struct<ids array<int>, weights array<float>>")


def labelled_sample(rows: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows with a label, evenly over its values as far as there are enough, chosen by a hash of ``doc_id``.

    A value with fewer rows than its share gives all of them.
    """
    rows = rows.filter(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()  # the model has a class for each of them
    if not counts:
        return rows
    share = F.create_map(*(F.lit(x) for value, count in counts for x in (value, size / len(counts) / count)))
    return rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col(label)] * (1 << 20))


@dataclass
class SubwordModel:
    """Class values, and for each bucket and class what one feature adds to the class's logit."""

    spec: Features
    classes: list
    table: np.ndarray
    bias: np.ndarray
    accept_from: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A row of class probabilities for every text; an empty text gets those of the bias alone."""
        out = []
        for chunk in text_chunks(texts):
            kinds = list(feature_kinds(chunk, self.spec))
            logits = np.tile(self.bias, (chunk.last - chunk.first, 1))
            for buckets, offsets in kinds:
                own = np.maximum(np.diff(offsets), 1) * len(kinds)
                for c in range(len(self.classes)):
                    logits[:, c] += sums_by_document(self.table[c][buckets], offsets) / own
            out.append(_softmax(logits))
        return np.concatenate(out) if out else np.zeros((0, len(self.classes)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(sample: DataFrame, label: str, text: str, spec: Features, dim: int = 16, epochs: int = 6, rate: float = 0.5,
          accepted: float = 0.99, seed: int = 7) -> SubwordModel:
    """A model of the sample's labels; the sample must be bounded, as its features go to the driver.

    A fifth of the sample is held back: it sets the temperature of the softmax,
    so that probabilities match how often the model is right, and the least
    probability that ``accepted`` of the right answers reach. A sample without
    labels gives a model with one class, null.
    """
    rows = sample.select("doc_id", F.col(label).alias("label"), text_bags(spec)(F.col(text)).alias("bag")).orderBy("doc_id").toArrow()
    labels, bag = rows["label"].to_pylist(), rows["bag"].combine_chunks()
    ids, weights = ([x.values.to_numpy() for x in bag.field(name)] for name in ("ids", "weights"))
    classes = sorted(set(labels)) or [None]
    target = np.array([classes.index(x) for x in labels], int)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << spec.bits, dim)).astype(np.float32) / dim
    out, bias = np.zeros((len(classes), dim), np.float32), np.zeros(len(classes), np.float32)
    shuffled = rng.permutation([i for i in range(len(labels)) if len(ids[i])]).astype(int)
    held, learned = shuffled[:len(shuffled) // 5], shuffled[len(shuffled) // 5:]
    step, steps = 0, max(1, epochs * len(learned))
    for _ in range(epochs):
        for i in rng.permutation(learned):
            now, step = rate * (1 - step / steps), step + 1
            mean = weights[i] @ vectors[ids[i]]
            error = _softmax(out @ mean + bias)
            error[target[i]] -= 1
            back = error @ out
            out -= now * np.outer(error, mean)
            bias -= now * 0.1 * error
            vectors[ids[i]] -= np.outer(weights[i] / (weights[i] @ weights[i]), now * back)  # moves the text's mean by the whole step
    table = out @ vectors.T
    logits = np.array([table[:, ids[i]] @ weights[i] + bias for i in held]).reshape(-1, len(classes))
    heat, accept_from = 1.0, 0.0
    if len(held):
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), target[held]] + 1e-12).mean()
        heat = min(np.geomspace(0.25, 8, 41), key=loss)
        p = _softmax(logits / heat)
        right = p.argmax(axis=1) == target[held]
        accept_from = float(np.quantile(p.max(axis=1)[right], 1 - accepted)) if right.any() else 0.0
    return SubwordModel(spec, classes, (table / heat).astype(np.float32), bias / heat, accept_from)
