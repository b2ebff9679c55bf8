"""Packing tokenised documents into as few training sequences of one length as possible.

Only the lengths of documents decide how they fit together, and a length is at
most that of a sequence. So the plan is made once, on the count of documents of
every length, however many documents there are. Bin completion takes the longest
document left and tries the undominated fillings around it, least waste first,
each repeated as often as the counts allow. Branches that waste too much to beat
the best plan so far are cut; the first such plan comes from best fit.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.shipping import ship_by_value
from fundscope.llm.tables import read_table, running_start, stored

ship_by_value(__name__)

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
MORE_FILLINGS = 2000
ROWS_PER_BIN = 20_000
LEAST_BINS = 64
# How byte-level BPE splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(tokenizer_file: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The vocabulary of a byte-level BPE ``tokenizer.json``: the id of every token by its bytes, and of every added token by its name.

    In that file a printable Latin-1 character stands for its own byte and the
    characters from U+0100 on stand for the other bytes in order.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = json.load(file)
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    added = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in added}, added


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Documents (``doc_id``, ``text``) as pieces of at most ``capacity`` tokens.

    Every document ends in the token ``END_TOKEN``; a null text is that token
    alone. Longer documents are cut into full pieces, of which only the first
    may be shorter. Columns: ``doc_id``, ``piece`` from 0, ``start``,
    ``length``, ``ids_crc32`` of the unsigned little-endian ids, and, if asked
    for, ``ids``. The name of an added token in a text is that token.
    """
    # Broadcast, as a task would otherwise unpack the whole vocabulary anew and leave it to the garbage collector.
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_file))
    name = f"{os.path.basename(tokenizer_file)}-{os.path.getsize(tokenizer_file)}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tiktoken.registry.ENCODINGS  # lives as long as the worker, which serves many tasks
        if name not in known:
            ranks, added = shared.value
            known[name] = tiktoken.Encoding(name, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)
        for batch in batches:
            doc, rows, ids = [], [], []
            for i, text in enumerate(batch.column("text")):
                tokens = np.append(known[name].encode_to_numpy(text.as_py() or "", allowed_special="all"), END_TOKEN).astype("<u4")
                ends = range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = end - capacity if piece else 0
                    own = tokens[start:end]
                    doc.append(i)
                    rows.append((piece, start, end - start, zlib.crc32(own)))
                    if keep_ids:
                        ids.append(own.astype(np.int32))
            columns = [batch.column("doc_id").take(pa.array(doc, pa.int64())), *(pa.array(c, t) for c, t in zip(
                np.array(rows, np.int64).reshape(-1, 4).T, (pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * keep_ids, names + ["ids"] * keep_ids)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """A plan that puts every document, longest first, where it leaves the least room; equal sequences are filled as one group."""
    groups: dict[int, list[tuple[list[int], int]]] = {}  # by the room left: fillings and how many sequences have them
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in groups if r >= length), default=capacity)
            filling, times = groups[room].pop() if groups.get(room) else ([], left)
            each = min(room // length, left)
            used = min(times, left // each)
            if filling and times > used:
                groups[room].append((filling, times - used))
            if not groups.get(room):
                groups.pop(room, None)
            groups.setdefault(room - each * length, []).append((filling + [length] * each, used))
            left -= used * each
    return [group for own in groups.values() for group in own]


def dominated(filling: list[int], waste: int, counts: dict[int, int]) -> bool:
    """Whether a longer document that is left over fits in place of one or two of the filling's, which could then go where it was."""
    own = Counter(filling)
    left = sum(1 << length for length, n in counts.items() if n > own[length])  # bit n is set if a document of n tokens is left over
    pairs = {x + y for x in own for y in own if x != y or own[x] > 1}
    return any(left >> x + 1 & (1 << waste) - 1 for x in own) or any(left >> both & (1 << waste + 1) - 1 for both in pairs)


def fillings(room: int, counts: dict[int, int], most_waste: int) -> Iterator[list[int]]:
    """Ways to fill ``room`` with documents of ``counts``, least waste first and then longest documents first.

    Lengths in a filling fall. A branch says how many documents of one length
    to take, and is entered only if shorter ones can reach the sum it needs.
    Fillings that waste more than ``most_waste`` are left out.
    """
    lengths = sorted(length for length, n in counts.items() if n and length <= room)
    within, reached = (1 << room + 1) - 1, [1]  # bit n is set if documents up to a length can add up to n tokens
    for length in lengths:
        sums, most, step = reached[-1], min(counts[length], room // length), 1
        while most:
            step = min(step, most)
            sums |= sums << step * length & within
            most, step = most - step, step * 2
        reached.append(sums)
    for filled in range(room, max(0, room - most_waste) - 1, -1):
        if not reached[-1] >> filled & 1:
            continue
        branches: list[tuple[int, int, list[int]]] = [(len(lengths), filled, [])]
        while branches:
            at, rest, filling = branches.pop()
            if not rest:
                yield filling
                continue
            length, shorter = lengths[at - 1], reached[at - 1]
            branches += [(at - 1, rest - n * length, filling + [length] * n)
                         for n in range(min(counts[length], rest // length) + 1) if shorter >> rest - n * length & 1]


def plan_sequences(counts: dict[int, int], capacity: int, more_fillings: int = MORE_FILLINGS) -> list[tuple[list[int], int]]:
    """Fillings of a sequence and how often each is used; together they use up ``counts``, documents by length.

    Branch and bound: the plan by best fit is the first to beat. Each branch
    completes the sequence of the longest document left by an undominated
    filling, used as often as the counts allow, and ends when its waste rules
    out a plan of fewer sequences. The search is over when no plan can be
    shorter, or when ``more_fillings`` were tried after the first that failed;
    the shortest plan found always holds all documents. Only the last branch
    keeps its choices in memory; one that is returned to lists them again from
    where it was left.
    """
    counts = {length: n for length, n in counts.items() if n}
    total = sum(length * n for length, n in counts.items())
    best = best_fit(counts, capacity)
    size, least = sum(times for _, times in best), -(-total // capacity)
    plan: list[tuple[list[int], int]] = []
    wasted, tried, failed = 0, 0, False

    def use(filling: list[int], times: int) -> int:
        for length in filling:
            counts[length] -= times
        return times * (capacity - sum(filling))

    def choices_of(longest: int, tried: int) -> Iterator[list[int]]:
        left = counts | {longest: counts[longest] - 1}
        return islice(fillings(capacity - longest, left, (size - 1) * capacity - total - wasted), tried, None)

    branches = [[max(counts), 0]] if size > least else []  # the longest document left and how many fillings were tried around it
    choices = choices_of(*branches[-1]) if branches else iter(())
    while branches and size > least and tried <= more_fillings:
        if len(plan) == len(branches):  # what followed the last filling of this branch is done
            filling, times = plan.pop()
            wasted += use(filling, -times)
            failed = True
            choices = choices_of(*branches[-1])
        longest = branches[-1][0]
        filling = next(choices, None)
        if filling is None:
            branches.pop()
            continue
        branches[-1][1] += 1
        tried += failed
        waste = capacity - longest - sum(filling)
        times = min(counts[length] // n for length, n in Counter([longest, *filling]).items())
        if wasted + times * waste > (size - 1) * capacity - total or dominated(filling, waste, counts | {longest: counts[longest] - 1}):
            failed = True
            continue
        plan.append(([longest, *filling], times))
        wasted += use(*plan[-1])
        if any(counts.values()):
            branches.append([max(length for length, n in counts.items() if n), 0])
            choices = choices_of(*branches[-1])
        else:
            best, size = list(plan), sum(times for _, times in plan)
    return best


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``, the piece's place in the sequence; places follow each other without gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` and is read twice, so
    it should be stored. Repeated rows are packed one by one.
    """
    counts = dict(pieces.groupBy("length").count().collect())  # at most one row for each length up to the capacity
    rows, sequences, used = [], 0, dict.fromkeys(counts, 0)
    for filling, times in plan_sequences(counts, capacity):
        offset = 0
        for length in filling:
            rows.append((length, used[length], sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, (length << 48) + rank, "right") - 1
        return pa.StructArray.from_arrays([pa.array(table[at, 2] + rank - table[at, 1]), pa.array(table[at, 3])], ["sequence_id", "offset"])

    bins = max(LEAST_BINS, sum(counts.values()) // ROWS_PER_BIN)
    ranked = running_start(pieces.withColumns({"_one": F.lit(1), "_bin": F.pmod(F.xxhash64("doc_id", "piece"), F.lit(bins))}),
                           ["length"], ["doc_id", "piece"], "_one", "_bin", "_rank")
    placed = F.arrow_udf(place, "struct<sequence_id long, offset long>").asNondeterministic()(F.col("length"), F.col("_rank"))
    return ranked.withColumn("_place", placed).select(*pieces.columns, "_place.*")


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, keep_ids: bool = True) -> DataFrame:
    """The documents' pieces with their token ids and places in sequences of ``SEQUENCE_TOKENS``.

    The tokenizer is ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` unless a file is given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(stored(token_pieces(documents, tokenizer_file, keep_ids=keep_ids)))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document: its tokens' checksum and its place in a sequence."""
    return pack_documents(read_table(spark, tables_dir, "documents"), keep_ids=False)
