"""Language-model scores of texts by prediction by partial matching (PPM).

A trie of byte contexts is counted over the whole training corpus. The next
byte is predicted by the longest context in the trie that was followed by it;
each longer context passes on what it set aside for an escape, and the bytes it
would have predicted itself are excluded below it. The probabilities of all
trie nodes are worked out once, so a text is scored by array lookups.

Every string of the corpus is a node, however rare. So that no task holds the
whole trie, nodes are dealt by the last two bytes of their context: what a
byte's probability depends on then lies in one part. Texts are scored in blocks
that first ask the parts for the values of their different strings.

As a base line, texts are also scored by the frequencies of whole words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.functions.shipping import ship_by_value
from fundscope.llm.tables import learning_fold, read_table, stored
from fundscope.llm.text_arrays import TextChunk, sums_by_document, text_chunks, words_of

ship_by_value(__name__)

LONGEST = 6  # bytes of a string in the trie: a context of up to five and the byte after it
CHUNK_BYTES = 1 << 20  # of text that arrays hold at a time
BLOCK_BYTES = 1 << 24  # of text that one task scores at a time; the trie has as many parts as there are blocks
END = 0x5851F42D4C957F2D  # stands for the end of a text among word hashes


class LookupTable:
    """Positions of 64-bit keys, by open addressing in arrays."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys, self.at = np.zeros(1 << self.bits, np.uint64), np.full(1 << self.bits, -1, np.int32)
        rows, slots = np.arange(len(keys)), self._slots(keys)
        while len(rows):
            free = np.flatnonzero(self.at[slots] < 0)
            _, first = np.unique(slots[free], return_index=True)
            won = free[first]
            self.keys[slots[won]], self.at[slots[won]] = keys[rows[won]], rows[won]
            lost = np.ones(len(rows), bool)
            lost[won] = False
            rows, slots = rows[lost], (slots[lost] + 1) & (len(self.at) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of every key, -1 for keys that are not in the table."""
        slots = self._slots(keys)
        out = self.at[slots]
        other = np.flatnonzero((self.keys[slots] != keys) & (out >= 0))
        out[other] = -1
        slots = slots[other]
        while len(other):
            slots = (slots + 1) & (len(self.at) - 1)
            at, hit = self.at[slots], self.keys[slots] == keys[other]
            out[other[hit & (at >= 0)]] = at[hit & (at >= 0)]
            going = ~hit & (at >= 0)
            other, slots = other[going], slots[going]
        return out


def _padded(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Every text with one zero byte before it and ``LONGEST`` after it, and where each text starts among them."""
    offsets = chunk.offsets + (LONGEST + 1) * np.arange(len(chunk.offsets)) + 1
    data = np.zeros(len(chunk.data) + (LONGEST + 1) * (len(offsets) - 1) + 1, np.uint8)
    data[np.arange(len(chunk.data)) + np.repeat(offsets[:-1] - chunk.offsets[:-1], np.diff(chunk.offsets))] = chunk.data
    return data, offsets


def _strings(data: np.ndarray, length: int) -> np.ndarray:
    """The string of ``length`` bytes from every place on, as a number after a leading 1 that tells lengths apart."""
    n = len(data) - length + 1
    out = np.ones(max(n, 0), np.uint64)
    for i in range(length if n > 0 else 0):
        out = (out << np.uint64(8)) | data[i:n + i]
    return out


def _predicted(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """The string that ends at each byte of every text and at its end, and the range of each text among them."""
    data, offsets = _padded(chunk)
    lengths = np.diff(chunk.offsets) + 1
    own = np.concatenate(([0], np.cumsum(lengths)))
    # Before a text stand zeros, which no context in the trie starts with but its own.
    strings = _strings(np.concatenate((np.zeros(LONGEST - 1, np.uint8), data)), LONGEST)
    return strings[np.arange(own[-1]) + np.repeat(offsets[:-1] - own[:-1], lengths)], own


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1])))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[_starts(values)]


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    starts = _starts(values)
    return values[starts], np.diff(np.append(starts, len(values)))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    starts = _starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the task's texts: how often each string of ``LONGEST`` bytes and each word hash occurs."""
    found = {"bytes": [], "words": []}
    for batch in batches:
        for chunk in text_chunks(batch.column("text"), CHUNK_BYTES):
            chunk = chunk.lower()
            data, offsets = _padded(chunk)
            starts = np.zeros(len(data) - LONGEST + 1, bool)
            starts[np.concatenate([np.arange(a - 1, a + n) for a, n in zip(offsets, np.diff(chunk.offsets), strict=False)])] = True
            ends = np.full(chunk.last - chunk.first, END, np.uint64)
            for kind, keys in (("bytes", _strings(data, LONGEST)[starts]), ("words", np.concatenate([words_of(chunk).hash, ends]))):
                found[kind].append(_counted(keys))
                if len(found[kind]) >= 8:
                    found[kind] = [_merged(found[kind])]
    for kind, parts in found.items():
        if parts:
            keys, counts = _merged(parts)
            for at in range(0, len(keys), 1 << 17):
                own = keys[at:at + (1 << 17)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), kind == "words")), pa.array(own.view(np.int64)),
                                                  pa.array(counts[at:at + (1 << 17)])], ["is_word", "key", "n"])


class ByteModel:
    """Log10 probabilities of all trie nodes and what each hands on to shorter contexts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        """``keys``: the nodes as numbers of ``_strings``.

        Values are right after those contexts whose nodes are all there, with
        their contexts and those of the same byte after shorter contexts.
        """
        order = np.argsort(keys)  # shorter strings first
        keys, counts = keys[order], counts[order].astype(float)
        self.table = LookupTable(keys)
        parent = self.table.find(keys >> np.uint64(8))
        size = np.searchsorted(np.array([256**i for i in range(1, LONGEST + 1)], np.uint64), keys, "right")
        top = size == 1
        self.p, self.pass_on = np.zeros(len(keys)), np.ones(len(keys))
        self.p[top] = counts[top] / (counts[top].sum() + top.sum()) if top.any() else 0
        self.unseen = (top.sum() / (counts[top].sum() + top.sum()) if top.any() else 1.0) / max(1, 256 - top.sum())
        for length in range(2, LONGEST + 1):
            own = np.flatnonzero((size == length) & (parent >= 0))
            context = parent[own]
            self.p[own] = (counts[own] - 0.5) / counts[context]  # half a count of each byte seen is set aside for an escape
            tail = keys[own] & np.uint64(256**(length - 1) - 1) | np.uint64(256**(length - 1))
            below = self.table.find(tail)  # the same byte after the context without its first byte
            lower = np.where(below >= 0, self.p[below], 0.0)
            kept = np.bincount(context, self.p[own], len(keys))
            excluded = np.bincount(context, lower, len(keys))
            used = np.unique(context)
            self.pass_on[used] = np.maximum(1 - kept[used], 1e-9) / np.maximum(1 - excluded[used], 1e-9)
        self.p, self.pass_on = np.log10(self.p).astype(np.float32), np.log10(self.pass_on).astype(np.float32)

    def values(self, longest: np.ndarray) -> np.ndarray:
        """The log10 probability of the last byte of every string of ``LONGEST`` bytes after the others."""
        out = np.zeros(len(longest), np.float32)
        open_ = None
        for length in range(LONGEST, 0, -1):
            size = np.uint64(256**length)
            keys = (longest if open_ is None else longest[open_]) & (size - np.uint64(1)) | size
            at = self.table.find(keys)
            hit = at >= 0
            if open_ is None:
                out[hit] = self.p[at[hit]]
                open_ = np.flatnonzero(~hit)
                keys = keys[open_]
            else:
                out[open_[hit]] += self.p[at[hit]]
                open_, keys = open_[~hit], keys[~hit]
            if length > 1:
                context = self.table.find(keys >> np.uint64(8))
                out[open_] += np.where(context >= 0, self.pass_on[context], 0)
            else:
                out[open_] += np.log10(self.unseen)
        return out

    def score(self, chunk: TextChunk) -> np.ndarray:
        """The log10 probability of every text, its end included."""
        strings, offsets = _predicted(chunk)
        return sums_by_document(self.values(strings), offsets)


def train(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All strings of ``LONGEST`` bytes and all word hashes of the texts with their counts: ``key``, ``n``."""
    counts = stored(texts.select("text").mapInArrow(_count, "is_word boolean, key long, n long").groupBy("is_word", "key").agg(F.sum("n").alias("n")))
    return counts.filter("not is_word").select("key", "n"), counts.filter("is_word").select("key", "n")


def _part(strings: Column | np.ndarray, parts: int) -> Column | np.ndarray:
    """The part of the trie for bytes after strings that end like these."""
    return strings % 65536 * 40503 % 65536 % parts


def _lists(values: np.ndarray, part: np.ndarray, parts: int) -> pa.Array:
    """The values of every part as a list."""
    order = np.argsort(part, kind="stable")
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(part[order], np.arange(parts + 1)), pa.int32()), pa.array(values[order]))


def _asked(parts: int) -> Callable[[pa.Table], pa.Table]:
    """For a block of texts: its different strings and word hashes, by the part that knows them."""
    def ask(texts: pa.Table) -> pa.Table:
        strings, words = [], [np.array([END], np.uint64)]
        for chunk in text_chunks(texts["text"], CHUNK_BYTES):
            chunk = chunk.lower()
            strings.append(_distinct(_predicted(chunk)[0]))
            words.append(_distinct(words_of(chunk).hash))
        strings, words = (_distinct(np.concatenate(x)).view(np.int64) for x in (strings, words))
        return pa.table({"_block": pa.array(np.full(parts, texts["_block"][0].as_py())), "part": pa.array(np.arange(parts)),
                         "strings": _lists(strings, _part(strings >> 8, parts), parts), "words": _lists(words, words % parts, parts)})

    return ask


def _answered(short: np.ndarray, counts: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For one part: the values of all strings and the counts of all words that blocks ask for.

    ``short`` are the nodes of one and two bytes, which every part needs.
    """
    def answer(known: pa.Table, asked: pa.Table) -> pa.Table:
        is_word, keys, n = (known[c].to_numpy() for c in ("is_word", "key", "n"))
        is_word, keys = is_word.astype(bool), keys.view(np.uint64)
        words, times = LookupTable(keys[is_word]), np.append(n[is_word], 0)  # the last one for words that are not found
        model = ByteModel(np.concatenate((short, keys[~is_word])), np.concatenate((counts, n[~is_word])))
        flat = lambda name: pc.list_flatten(asked[name].combine_chunks()).to_numpy(zero_copy_only=False).view(np.uint64)
        like = lambda name, values: pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(pc.list_value_length(asked[name]).to_numpy()))), pa.int32()), pa.array(values))
        return pa.table({"_block": asked["_block"], "strings": asked["strings"], "logs": like("strings", model.values(flat("strings"))),
                         "words": asked["words"], "times": like("words", times[words.find(flat("words"))])})

    return answer


def with_scores(documents: DataFrame, strings: DataFrame, words: DataFrame) -> DataFrame:
    """Scores of every document; its columns other than ``text`` stay.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10, by word frequencies with one added
    to each count) and ``score`` (log10, by the byte model). Letters A-Z count
    as lower case and a null text as empty.
    """
    n, v = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    parts = (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    start = F.explode(F.array(*(F.shiftright("key", 8 * i) for i in range(LONGEST))))
    nodes = stored(strings.select(start.alias("key"), "n").groupBy("key").agg(F.sum("n").alias("n")))
    short = nodes.filter(F.col("key") < 1 << 24).toArrow()  # at most 256 + 65,536 rows
    # A node is needed where it is predicted and, unless it is of full length, where it is the context.
    places = F.array(_part(F.shiftright("key", 8), parts), _part(F.when(F.col("key") < 1 << 48, F.col("key")).otherwise(F.shiftright("key", 8)), parts))
    known = (nodes.filter(F.col("key") >= 1 << 24).select(F.explode(F.array_distinct(places)).alias("part"), F.lit(False).alias("is_word"), "key", "n")
             .union(words.select(F.pmod("key", F.lit(parts)), F.lit(True), "key", "n")))

    plain = [F.col(f"`{name}`") for name, kind in documents.dtypes if "map<" not in kind]
    blocks = documents.withColumn("_block", F.pmod(F.xxhash64(*plain), F.lit(parts)))
    asked = blocks.groupBy("_block").applyInArrow(_asked(parts), "_block long, part long, strings array<long>, words array<long>")
    answer = _answered(short["key"].to_numpy().view(np.uint64), short["n"].to_numpy())
    answers = known.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(
        answer, "_block long, strings array<long>, logs array<float>, words array<long>, times array<long>")
    scores = T.StructType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double")
    others = [f for f in documents.schema if f.name not in ("text", *scores.names)]

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        flat = lambda name: pc.list_flatten(answers[name].combine_chunks()).to_numpy(zero_copy_only=False)
        table, logs = LookupTable(flat("strings").view(np.uint64)), flat("logs")
        known_words, times = LookupTable(flat("words").view(np.uint64)), flat("times")
        end = times[known_words.find(np.array([END], np.uint64))[0]]
        found = []
        for chunk in text_chunks(texts["text"], CHUNK_BYTES):
            chunk = chunk.lower()
            predicted, offsets = _predicted(chunk)
            own = words_of(chunk)
            count = times[known_words.find(own.hash)]
            tokens = np.diff(own.offsets) + 1
            base = sums_by_document(np.log10(count + 1.0), own.offsets) + np.log10(end + 1.0) - tokens * np.log10(n + v + 1.0)
            found.append((tokens, sums_by_document(count > 0, own.offsets) + int(end > 0), np.full(len(tokens), n), base,
                          sums_by_document(logs[table.find(predicted)], offsets)))
        return pa.table([texts[f.name] for f in others] + [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                        [f.name for f in others] + scores.names)

    return blocks.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(score, T.StructType(others + scores.fields))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both scores of every document, learned from six sevenths of them."""
    documents, learn = read_table(spark, tables_dir, "documents").select("doc_id", "text"), learning_fold("doc_id", 7, 2)
    strings, words = train(documents.filter(learn))
    return with_scores(documents.withColumn("held_out", ~learn), strings, words)
