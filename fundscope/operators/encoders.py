"""Sentence encoders: turn a text column into an ``array<float>`` embedding column.

An encoder has a ``name`` (stored with every vector so an index is never mixed
with another encoder's vectors), a ``width`` and a ``transform(df, text_col,
out_col)``. Encoding runs inside tasks on Arrow batches (an iterator pandas
UDF), so a model is loaded once per Python worker and no text passes through
the driver.

Two encoders are provided:

* :class:`HashingEncoder`, the offline default: signed feature hashing of
  lower-cased word tokens, L2-normalised. It is lexical, not semantic: texts
  sharing words score high; paraphrases do not.
* :class:`ModelEncoder`, which wraps any pretrained sentence encoder the
  caller can load inside a worker (an object with ``encode(list[str])``
  returning a 2-D array), such as a sentence-transformer model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.functions.shipping import ship_by_value

ship_by_value(__name__)

# Word tokens: maximal runs of letters, digits, combining marks and underscores, lower-cased.
TOKEN_SEPARATOR = r"[^\p{L}\p{N}\p{M}_]+"
TEXTS_AT_ONCE = 512


def token_hashes(text: F.Column) -> F.Column:
    """64-bit hashes of the lower-cased word tokens of a text, computed in the JVM."""
    tokens = F.filter(F.split(F.lower(text), TOKEN_SEPARATOR), lambda t: t != "")
    return F.transform(tokens, lambda t: F.xxhash64(t))


def scatter_hashes(hashes: pd.Series, width: int) -> pd.Series:
    """Signed feature-hashing vectors from per-text token hashes (float32, unit length or all zero).

    Bucket is the unsigned hash modulo ``width``; the sign is its top bit.
    """
    lengths = np.fromiter((0 if h is None else len(h) for h in hashes), dtype=np.int64, count=len(hashes))
    out = np.zeros((len(hashes), width), dtype=np.float64)
    if lengths.sum():
        flat = np.concatenate([np.asarray(h, dtype=np.int64) for h in hashes if h is not None and len(h)])
        unsigned = flat.view(np.uint64)
        rows = np.repeat(np.arange(len(hashes)), lengths)
        cols = (unsigned % np.uint64(width)).astype(np.int64)
        signs = np.where((unsigned >> np.uint64(63)) == 0, 1.0, -1.0)
        np.add.at(out, (rows, cols), signs)
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    out = np.where(norms > 0, out / np.where(norms > 0, norms, 1.0), 0.0).astype(np.float32)
    return pd.Series(list(out))


class HashingEncoder:
    """Signed feature hashing of word tokens into ``width`` dimensions.

    Tokenising and hashing are Spark expressions; only the scatter-add into
    the vector runs in Python, vectorised over an Arrow batch.
    """

    def __init__(self, width: int = 64):
        self.width = width
        self.name = f"hashing-words-{width}"

    def transform(self, df: DataFrame, text_col: str = "text", out_col: str = "embedding") -> DataFrame:
        width = self.width

        @F.pandas_udf(T.ArrayType(T.FloatType()))
        def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for hashes in batches:
                # Few texts at a time, as long ones have many hashes.
                parts = [scatter_hashes(hashes.iloc[at:at + TEXTS_AT_ONCE], width) for at in range(0, len(hashes), TEXTS_AT_ONCE)]
                yield pd.concat(parts, ignore_index=True) if parts else scatter_hashes(hashes, width)

        return df.withColumn(out_col, embed(token_hashes(F.col(text_col))))


_MODELS: dict[str, object] = {}


class ModelEncoder:
    """A pretrained sentence encoder loaded by ``load()`` inside each Python worker.

    ``load`` must be importable or picklable and return an object with
    ``encode(list_of_texts) -> array (n, width)``; it runs once per worker
    process and the model is reused for every batch.
    """

    def __init__(self, name: str, width: int, load: Callable[[], object], batch_size: int = 64):
        self.name, self.width, self.load, self.batch_size = name, width, load, batch_size

    def transform(self, df: DataFrame, text_col: str = "text", out_col: str = "embedding") -> DataFrame:
        name, load, batch_size, width = self.name, self.load, self.batch_size, self.width

        @F.pandas_udf(T.ArrayType(T.FloatType()))
        def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = _MODELS.get(name)
            if model is None:
                model = _MODELS[name] = load()
            for texts in batches:
                items = ["" if t is None else str(t) for t in texts]
                parts = [np.asarray(model.encode(items[i:i + batch_size]), dtype=np.float32)
                         for i in range(0, len(items), batch_size)]
                mat = np.vstack(parts) if parts else np.zeros((0, width), dtype=np.float32)
                yield pd.Series(list(mat))

        return df.withColumn(out_col, embed(F.col(text_col)))


DEFAULT_ENCODER = HashingEncoder(64)
