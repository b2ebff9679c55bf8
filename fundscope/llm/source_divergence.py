"""How the words of each source differ from those of the other sources of its language.

Every language keeps the terms of at least three of its documents. They are
sorted and built into minimal acyclic transducers, which give each its place in
the order. All texts are then streamed through the transducers and counted anew
by place, so counting needs no strings, and ties are decided by the places.

Shares are whole numbers of a thousand millionths, so all results are exact. A
block of terms is compared at a time: it holds the counts of all sources for these
terms and returns one sum for each pair of sources and the best terms of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.functions.shipping import ship_by_value
from fundscope.llm.tables import read_table, stored
from fundscope.llm.term_transducer import Transducer, build_transducer
from fundscope.llm.text_arrays import TextChunk, mixed, span_hashes, text_chunks

ship_by_value(__name__)

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
CHUNK_BYTES = 1 << 22
BLOCK_TERMS = 100_000  # in one transducer, about
BLOCKS_AT_ONCE = 16  # transducers that a task holds; texts are read once for each such set
COMPARED_TERMS = 2048  # in a block of counts
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_BASE = 0x8CB92BA72F3D8DD7
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _terms(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every run of letters; all bytes from 128 on count as letters."""
    inside = _LETTER[chunk.data]
    border = np.zeros(len(inside) + 1, bool)
    border[chunk.offsets] = True
    start = np.flatnonzero(inside & (border[:-1] | ~np.concatenate(([False], inside[:-1]))))
    end = np.flatnonzero(inside & (border[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    return start, end, np.searchsorted(chunk.offsets, start, "right") - 1


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """data[start:end] as text for every pair of bounds."""
    offsets = np.concatenate(([0], np.cumsum(end - start)))
    bytes_at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[bytes_at])).cast(pa.string())


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of documents with each term, by language, for every run of documents."""
    for batch in batches:
        lang = batch["lang"].dictionary_encode()
        code = lang.indices.to_numpy().astype(np.uint64)
        for chunk in text_chunks(batch["text"], CHUNK_BYTES):
            chunk = chunk.lower()
            start, end, document = _terms(chunk)
            hashes = span_hashes(_VALUES[chunk.data], start, end, _BASE)
            _, once = np.unique(mixed(hashes + document.astype(np.uint64) * np.uint64(_BASE)), return_index=True)
            own = code[chunk.first + document[once]]
            _, first, n = np.unique(mixed(hashes[once] + own * np.uint64(_BASE)), return_index=True, return_counts=True)
            at = once[first]
            yield pa.record_batch({"lang": lang.dictionary.take(pa.array(own[first].astype(np.int64))), "term": _strings(chunk.data, start[at], end[at]), "n_docs": pa.array(n, pa.int64())})


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The transducer of a task's sorted keys."""
    parts = [b for b in batches if b.num_rows]
    if parts:
        keys = pa.chunked_array([b["key"] for b in parts]).cast(pa.large_string()).combine_chunks()
        _, offsets, data = keys.buffers()
        bounds = np.frombuffer(offsets, np.int64)[keys.offset:keys.offset + len(keys) + 1]
        built = build_transducer(np.frombuffer(data, np.uint8), bounds)
        yield pa.record_batch({"block": parts[0]["block"].slice(0, 1), "parts": pa.array([built.to_bytes()], pa.list_(pa.binary()))})


def _recount(shared):
    """Counts the terms of texts, by language and source, by the places that the shared transducers give them."""
    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [(block, Transducer.from_bytes(parts)) for block, parts in shared.value]
        for batch in batches:
            lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
            both = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            groups, group_of = np.unique(both, return_inverse=True)
            group_lang = lang.dictionary.take(pa.array(groups // max(1, len(source.dictionary))))
            group_source = source.dictionary.take(pa.array(groups % max(1, len(source.dictionary))))
            # Keys start with the language, so each text goes on from the state that its language leads to.
            prefixes = [f"{x}\0".encode() for x in group_lang.to_pylist()]
            ends = np.cumsum([0, *map(len, prefixes)], dtype=np.int64)
            begun = [t.walk(np.frombuffer(b"".join(prefixes), np.uint8), ends[:-1], ends[1:]) for _, t in known]
            counts: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in known]
            for chunk in text_chunks(batch["text"], CHUNK_BYTES):
                chunk = chunk.lower()
                start, end, document = _terms(chunk)
                group = group_of[chunk.first + document]
                for (_, transducer), (state, passed), found in zip(known, begun, counts, strict=True):
                    place = transducer.ordinals(chunk.data, start, end, state[group], passed[group])
                    hit = place >= 0
                    found.append(np.unique((group[hit] << 32) | place[hit], return_counts=True))
            for (block, _), found in zip(known, counts, strict=True):
                if found:
                    keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
                    n = np.bincount(at, np.concatenate([c for _, c in found]), len(keys)).astype(np.int64)
                    own = pa.array(keys >> 32)
                    yield pa.record_batch({"lang": group_lang.take(own), "source": group_source.take(own),
                                           "ordinal": pa.array((block << 32) | (keys & 0xFFFFFFFF)), "n": pa.array(n)})
    return recount


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / total), three digits at a time so that no step overflows."""
    rest, share = count + 1, np.zeros(np.broadcast(count, total).shape, np.int64)
    share += rest // total
    rest = rest % total
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // total, rest * 1000 % total
    return 1 + share


def _compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """For each block of terms: what it adds to the divergence of every pair of sources, and each source's best terms."""
    pair_type = pa.struct([("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])
    term_type = pa.struct([("source", pa.string()), ("ordinal", pa.int64()), ("value", pa.int64())])
    for cells, totals in batches:
        pairs, terms = [], []
        for cell, total in zip(cells, totals, strict=True):
            cell, total = cell.values, total.values
            names, sizes = total.field("source"), total.field("size").to_numpy()
            ordinals, row = np.unique(cell.field("ordinal").to_numpy(), return_inverse=True)
            column = pc.index_in(cell.field("source"), value_set=names).to_numpy()
            count = np.zeros((len(ordinals), len(names)), np.int64)
            count[row, column] = cell.field("n").to_numpy()
            p = shares(count, sizes)
            # The sizes are N + V: those of all sources add up to N of the language and V for each source.
            kept = total.field("kept")[0].as_py()
            q = shares(count.sum(axis=1), np.int64(sizes.sum() - (len(names) - 1) * kept))[:, None]
            a, b, value = [], [], []
            for i in range(len(names)):
                difference = p[:, i:i + 1] - p
                value.append((difference * difference // p).sum(axis=0))
                a.append(np.full(len(names), i))
                b.append(np.arange(len(names)))
            a, b, value = np.concatenate(a), np.concatenate(b), np.concatenate(value)
            pairs.append(pa.StructArray.from_arrays([names.take(pa.array(a)), names.take(pa.array(b)), pa.array(value)], fields=list(pair_type)))
            over = np.where((count > 0) & (p > q), (p - q) * (p - q) // q, -1)
            best = np.argsort(-over, axis=0, kind="stable")[:TOP_TERMS]  # equal values: smaller ordinals first
            at = np.broadcast_to(np.arange(len(names)), best.shape)
            good = over[best, at] >= 0
            terms.append(pa.StructArray.from_arrays([names.take(pa.array(at[good])), pa.array(ordinals[best[good]]), pa.array(over[best, at][good])], fields=list(term_type)))
        lists = lambda parts, kind: pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.concat_arrays(parts) if parts else pa.array([], kind))
        yield pa.StructArray.from_arrays([lists(pairs, pair_type), lists(terms, term_type)], ["pairs", "terms"])


def source_divergence(documents: DataFrame) -> DataFrame:
    """How far every source is from each other one of its language, and the terms it uses more than its language does.

    Reads ``text``, ``lang`` and ``source``; nulls are empty texts, and repeated
    rows count each. Returns ``lang``, ``source``, ``part``, ``item``, ``value``
    and ``rank``: part ``pair`` has a row for each other source, part ``term`` up
    to 200 terms. A language without kept terms has pairs of value 0, and an
    empty table gives no rows. Terms of any length are read whole.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    documents = documents.select(*map(empty, ("lang", "source", "text")))
    kept = stored(documents.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, n_docs long")
                  .groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs")).filter(F.col("n_docs") >= LEAST_DOCUMENTS)
                  .select("lang", "term", F.concat("lang", F.lit("\0"), "term").alias("key")))
    blocks = max(1, -(-kept.count() // BLOCK_TERMS))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ordered = stored(kept.repartitionByRange(blocks, "key").sortWithinPartitions("key").select("*", F.spark_partition_id().alias("block"), place.alias("place")))
    ordinal = F.shiftleft(F.col("block").cast("long"), 32) + F.col("place")
    transducers = stored(ordered.select("key", "block").mapInArrow(_build, "block int, parts array<binary>"))
    spark, counts = documents.sparkSession, []
    for first in range(0, blocks, BLOCKS_AT_ONCE):  # a set of bounded size is sent to the tasks at a time
        some = transducers.filter(F.col("block").between(first, first + BLOCKS_AT_ONCE - 1)).collect()
        shared = spark.sparkContext.broadcast([(r["block"], list(map(bytes, r["parts"]))) for r in some])
        counts.append(documents.mapInArrow(_recount(shared), "lang string, source string, ordinal long, n long"))
    cells = stored(reduce(DataFrame.union, counts).groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")))
    # Sizes are the words counted plus one for each kept term.
    sources = (documents.select("lang", "source").distinct()
               .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left")
               .join(kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left").fillna(0, ["words", "kept"]))
    sources = stored(sources.select("lang", "source", (F.col("words") + F.col("kept")).alias("size"), "kept"))
    totals = sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "size", "kept"))).alias("totals"))
    compare = F.arrow_udf(_compare, "struct<pairs array<struct<source string, item string, value long>>, terms array<struct<source string, ordinal long, value long>>>").asNondeterministic()
    compared = stored(cells.groupBy("lang", F.floor(F.col("ordinal") / COMPARED_TERMS).alias("part"))
                      .agg(F.collect_list(F.struct("ordinal", "source", "n")).alias("cells"))
                      .join(totals, "lang").select("lang", compare("cells", "totals").alias("c")).select("lang", "c.*"))
    sums = compared.select("lang", F.inline("pairs")).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = sources.select("lang", F.col("source").alias("item"))
    pairs = (sources.select("lang", "source").join(others, "lang").filter("source != item").join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    rank = lambda tie: F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie)).alias("rank")
    best = compared.select("lang", F.inline("terms")).select("*", rank("ordinal")).filter(F.col("rank") <= TOP_TERMS)
    terms = best.join(ordered.select(ordinal.alias("ordinal"), "term"), "ordinal")
    return pairs.select("*", rank("item")).union(terms.select("lang", "source", F.lit("term"), F.col("term").alias("item"), "value", "rank"))


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of every language, and the terms that set each source apart."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
