"""Passages that repeat across documents, found by sparse suffixes.

Of all suffixes of a text only those are retained that start at a minimiser: the
place of least hash among the places that a window of ``PASSAGE_WORDS`` words
covers. Equal windows retain equal suffixes, so any passage of that length that
occurs twice is marked by a suffix whose first words occur twice. Sorting the
retained suffixes by the hash of these words brings equal ones together. Matches
are then extended to the left and right: every window around a matched suffix is
compared whole, which finds exactly the words that lie in a repeated passage.

Copies of whole texts are set apart first, so that they cost one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.shipping import ship_by_value
from fundscope.llm.tables import read_table, stored
from fundscope.llm.text_arrays import Words, shingle_hashes, span_hashes, text_chunks, words_of

ship_by_value(__name__)

PASSAGE_WORDS = 50
PREFIX_WORDS = 26  # of a suffix, by which suffixes are sorted
_TEXT_BASE = 0x9FB21C651E98DF25


def _window_minimisers(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The least prefix hash in every window of ``PASSAGE_WORDS`` words, and the number of the window's first word."""
    hashes, first = shingle_hashes(words, PREFIX_WORDS)
    places = PASSAGE_WORDS - PREFIX_WORDS + 1
    n = len(hashes) - places + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    least, span = hashes, 1
    while span * 2 <= places:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:n], least[places - span:places - span + n])
    whole = first[places - 1:] - first[:n] == places - 1
    document = np.searchsorted(words.offsets, first, "right")
    whole &= document[:n] == document[places - 1:]
    return least[whole], first[:n][whole]


def _suffixes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.struct([("text_key", pa.int64()), ("n_words", pa.int64()), ("suffixes", pa.list_(pa.int64()))])
    for texts in batches:
        rows = []
        for chunk in text_chunks(texts):
            words = words_of(chunk)
            least, first = _window_minimisers(words)
            bounds = np.searchsorted(first, words.offsets)
            keys = span_hashes(words.hash, words.offsets[:-1], words.offsets[1:], _TEXT_BASE).view(np.int64)
            for i, n in enumerate(np.diff(words.offsets)):
                rows.append((int(keys[i]), int(n), np.unique(least[bounds[i]:bounds[i + 1]]).view(np.int64)))
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.StructArray.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, kind, strict=True)], fields=list(kind))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows whose minimiser is among the document's matched suffixes."""
    for batch in batches:
        matched = batch.column("matched")
        for chunk in text_chunks(batch.column("text")):
            words = words_of(chunk)
            least, first = _window_minimisers(words)
            bounds = np.searchsorted(first, words.offsets)
            chosen = [np.flatnonzero(np.isin(least[a:b], matched[i].values.to_numpy().view(np.uint64))) + a
                      for i, a, b in zip(range(chunk.first, chunk.last), bounds[:-1], bounds[1:], strict=True)]
            sizes = [len(c) for c in chosen]
            at = first[np.concatenate(chosen)] if chosen else np.zeros(0, np.int64)
            hashes, starts = shingle_hashes(words, PASSAGE_WORDS)
            document = np.repeat(np.arange(len(sizes)), sizes)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(document + chunk.first)), pa.array(at - words.offsets[document], pa.int32()),
                pa.array(hashes[np.searchsorted(starts, at)].view(np.int64))], ["doc_id", "at", "window"])


def _spans(at: pa.Array, other: pa.Array) -> pa.Array:
    """Windows, given by first word, joined to spans of one first document; ``other`` is where each window occurs first."""
    out = []
    for starts, docs in zip(at, other, strict=True):
        starts, docs = starts.values.to_numpy(), docs.values.to_numpy()
        order = np.argsort(starts)
        starts, docs = starts[order], docs[order]
        new = np.flatnonzero(np.concatenate(([True], (np.diff(starts) > PASSAGE_WORDS) | (np.diff(docs) != 0))))
        last = np.concatenate((new[1:], [len(starts)])) - 1
        out.append([{"start": int(starts[a]), "end": int(starts[b]) + PASSAGE_WORDS, "first_doc_id": int(docs[a])} for a, b in zip(new, last, strict=True)])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("first_doc_id", pa.int64())])))


def find_repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of 50 words or more that occur in an earlier document as well.

    Columns: ``doc_id``, ``start`` and ``end`` (words, from 0, ``end`` not
    included) and ``first_doc_id``, the document of least id that holds the
    passage. Where text from several documents meets, each of them has a row of
    its own, and such rows can overlap. A copy of a whole text has one row, which
    names the first copy. The first occurrence of a passage has no row.
    Ids are whole numbers; rows without an id or a text have none, and of rows
    that share an id and a text one counts.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    measure = F.arrow_udf(_suffixes, "struct<text_key long, n_words long, suffixes array<long>>").asNondeterministic()
    described = stored(documents.select("doc_id", measure(F.col("text")).alias("s")).select("doc_id", "s.*").filter(F.col("n_words") >= PASSAGE_WORDS))
    originals = stored(described.groupBy("text_key").agg(F.min("doc_id").alias("first_doc_id")))
    copies = described.join(originals, "text_key").filter("doc_id != first_doc_id").select(
        "doc_id", F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end"), "first_doc_id")
    suffixes = described.join(originals.select(F.col("first_doc_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id", F.explode("suffixes").alias("suffix"))
    matched = stored(suffixes.groupBy("suffix").count().filter("count > 1").select("suffix"))
    marked = stored(suffixes.join(matched, "suffix").groupBy("doc_id").agg(F.collect_set("suffix").alias("matched")))  # bounded by the document's length
    windows = stored(documents.join(marked, "doc_id").select("doc_id", "text", "matched").mapInArrow(_windows, "doc_id long, at int, window long"))
    first = stored(windows.groupBy("window").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc_id")).filter("n > 1").drop("n"))
    spans = F.arrow_udf(_spans, "array<struct<start long, end long, first_doc_id long>>")
    passages = (windows.join(first, "window").filter("doc_id != first_doc_id").groupBy("doc_id")
                .agg(F.collect_list(F.struct("at", "first_doc_id")).alias("w"))
                .select("doc_id", F.inline(spans(F.col("w.at"), F.col("w.first_doc_id")))))
    return passages.unionByName(copies)


def _without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    out = []
    for chunk in text_chunks(texts):
        words = words_of(chunk)
        for i in range(chunk.last - chunk.first):
            a, b = chunk.offsets[i], chunk.offsets[i + 1]
            own, keep, at = slice(words.offsets[i], words.offsets[i + 1]), [], a
            starts = np.append(words.start[own], b)
            for cut in sorted(cuts[chunk.first + i].as_py() or [], key=lambda c: c["start"]):
                keep.append(chunk.data[at:max(at, starts[cut["start"]])])
                at = max(at, starts[cut["end"]])
            out.append(b"".join(x.tobytes() for x in (*keep, chunk.data[at:b])).decode())
    return pa.array(out, pa.string())


def cut_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents with each repeated passage left in its first document only; columns stay, and texts left without a word go.

    The first document is the one of least id. Texts that share an id are told
    apart by their content and count as earlier than all others. Rows without
    an id stay as they are, and of rows alike in id and text all are cut alike.
    """
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"), F.col("doc_id").cast("long").alias("key"))
    shared = stored(rows.groupBy(F.col("key").alias("shared")).count().filter("shared is not null and count > 1").select("shared"))
    if not shared.isEmpty():
        content = F.xxhash64("key", "document.text")
        own = F.when(F.col("shared").isNull(), F.col("key")).otherwise(F.least(content, -content - 1))  # below zero
        rows = rows.join(shared, F.col("key") == F.col("shared"), "left").select("document", own.alias("key"))
    cuts = (find_repeated_passages(rows.select(F.col("key").alias("doc_id"), "document.text"))
            .groupBy(F.col("doc_id").alias("cut")).agg(F.collect_list(F.struct("start", "end")).alias("cuts")))
    is_cut, text = F.col("cuts").isNotNull(), F.col("document.text")
    left = F.when(is_cut, F.arrow_udf(_without, "string").asNondeterministic()(text, F.col("cuts"))).otherwise(text)
    joined = rows.join(cuts, F.col("key") == F.col("cut"), "left").withColumn("left", left).filter(~is_cut | F.col("left").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("left"), "n_chars": F.when(is_cut, F.length("left").cast("long")).otherwise(F.col("document.n_chars"))
           if "n_chars" in documents.columns else None}
    return joined.select(*(new.get(c, F.col(f"document.`{c}`")).alias(c) for c in documents.columns))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a document that an earlier one holds as well."""
    return find_repeated_passages(read_table(spark, tables_dir, "documents"))
