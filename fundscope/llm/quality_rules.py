"""Compression bands: text that compresses far better or worse than prose of its length is rejected.

Repeated phrases, copied lines and shouting lists compress many times better
than prose; encoded or random data hardly compress. Both the whole text and
its chunks of fixed size are held against the bands, so junk in one part of a
long text counts as well. The longer a text, the more a compressor has seen
when it reaches the end, so the limits rise with length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.shipping import ship_by_value
from fundscope.llm.tables import read_table

ship_by_value(__name__)

LEVEL = 3
# Up to so many bytes: least and greatest ratio of raw to compressed size that prose reaches.
BANDS = ((512, 1.05, 2.6), (1024, 1.2, 2.8), (2048, 1.35, 3.0), (4096, 1.4, 3.2), (16384, 1.45, 3.6),
         (65536, 1.5, 4.0), (float("inf"), 1.5, 4.5))
CHUNK_BYTES = 2048
ODD_CHUNK_SHARE = 0.34

_WHITE = " \t\n\v\f\r"
_FACTS = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("ratio", pa.float64()),
                    ("odd_chunk_share", pa.float64())])
_FACTS_SQL = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "ratio double, odd_chunk_share double")


def band_of(n_bytes: int) -> tuple[float, float]:
    """Least and greatest ratio for a text of this length."""
    return next((low, high) for limit, low, high in BANDS if n_bytes <= limit)


def repeated_window_words(words: list, size: int = 3) -> int:
    """Words that lie in a window of ``size`` words which occurs at least twice."""
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, reach = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + size - max(i, reach)
            reach = i + size
    return covered


def duplicate_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_WHITE)]
    return len(lines) - len(set(lines))


def text_facts(text: str | None, compressor: zstandard.ZstdCompressor) -> dict:
    text = text or ""
    data = text.encode()
    words = data.split()
    odd = size = 0
    chunks = max(1, round(len(data) / CHUNK_BYTES)) if data else 0
    for i in range(chunks):  # the last one takes a short rest, which would hardly compress by itself
        chunk = data[i * CHUNK_BYTES:(i + 1) * CHUNK_BYTES if i + 1 < chunks else None]
        low, high = band_of(len(chunk))
        size += len(chunk)
        odd += len(chunk) * (not low <= len(chunk) / len(compressor.compress(chunk)) <= high)
    return {"n_words": len(words), "word_chars": len(text) - sum(map(text.count, _WHITE)),
            "n_symbols": sum(map(text.count, "#*$%&|<>")), "n_dup_lines": duplicate_lines(text),
            "n_repeat_words": repeated_window_words(words),
            "ratio": len(data) / len(compressor.compress(data)) if data else 0.0,
            "odd_chunk_share": odd / size if size else 0.0}


def _facts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for texts in batches:
        yield pa.array((text_facts(text.as_py(), compressor) for text in texts), _FACTS)


def with_quality_rules(documents: DataFrame, text: str = "text", out: str = "quality") -> DataFrame:
    """Adds the struct ``out`` with each text's counts, compression ratios and verdict.

    ``base_failed`` holds for texts under 50 words and for those with more
    than half of their words in repeated three-word windows. ``kept`` is false
    for these, and for texts whose whole ratio lies outside the band of their
    length or with more than a third of their bytes in chunks outside theirs.
    Null texts count as empty and fail. All rows and columns stay; a column
    that already has the name ``out`` is replaced.
    """
    measure = F.arrow_udf(_facts, f"struct<{_FACTS_SQL}>").asNondeterministic()  # else it would run once for a filter and once more for the rows
    facts, n_bytes = F.col(out), F.octet_length(F.coalesce(F.col(text), F.lit("")))
    low, high = F.lit(None), F.lit(None)
    for limit, least, greatest in reversed(BANDS):
        low = F.when(n_bytes <= limit, least).otherwise(low)
        high = F.when(n_bytes <= limit, greatest).otherwise(high)
    failed = (facts.n_words < 50) | (100 * facts.n_repeat_words > 50 * facts.n_words)
    in_band = facts.ratio.between(low, high) & (facts.odd_chunk_share <= ODD_CHUNK_SHARE)
    return (documents.withColumn(out, measure(F.col(text)))
            .withColumn(out, facts.withField("base_failed", failed).withField("kept", ~failed & in_band)))


def keep_by_quality_rules(documents: DataFrame) -> DataFrame:
    """The rows whose text passes the quality rules, with their columns unchanged."""
    judged = with_quality_rules(documents, out="_quality_rules")
    return judged.filter("_quality_rules.kept").select(*(F.col(f"`{c}`") for c in documents.columns))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, compression ratios and verdict of every document."""
    judged = with_quality_rules(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "quality.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "ratio", "odd_chunk_share")
