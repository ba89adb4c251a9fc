"""Document fingerprints from closed syncmers.

A k-mer (k consecutive bytes) is an anchor when the least of its inner s-mers,
by hash, is its first or its last.  That depends on the k-mer alone, so a
passage has the same anchors wherever it stands, and every stretch of text has
some.  The fingerprint lists each anchor's hash with its distance from the
anchor before; two fingerprints match where anchors and distances agree.

Short texts hold few long k-mers, so they have a second list of anchors, from
shorter ones.  Two short texts are compared by that, all others by the first.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aquasentry.llm.batches import mix, slices, span_codes, text_bytes

#: Bytes of an anchor and of its inner pieces, for all texts and for a second list of texts under ``SHORT`` bytes.
LONG_ANCHORS, SHORT_ANCHORS, SHORT = (24, 5), (5, 3), 256
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, size=256, dtype=np.uint64)


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each ``width`` consecutive ones."""
    least, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least


def anchors(texts: pa.Array, k: int, s: int) -> list[bytes]:
    """Each text's anchors as 4 bytes: 24 bits of hash and up to 255 bytes of distance from the anchor before.

    A text without an anchor, such as one under ``k`` bytes, has its own hash as the only one.
    """
    data, offsets = text_bytes(texts)
    codes = _BYTES[data]
    last = max(len(data) - k + 1, 0)
    at = np.arange(last)
    if last:
        inner = np.arange(len(data) - s + 1)
        small = span_codes(codes, inner, inner + s)
        least = _window_least(small, k - s + 1)
        at = np.flatnonzero((least == small[:last]) | (least == small[k - s :]))
        text_of = np.searchsorted(offsets, at, side="right") - 1
        at = at[at + k <= offsets[text_of + 1]]
    firsts = np.searchsorted(at, offsets)
    gaps = np.diff(at, prepend=0)
    gaps[firsts[:-1][firsts[:-1] < len(at)]] = 255
    marks = (span_codes(codes, at, at + k) >> np.uint64(40) << np.uint64(8)) | np.minimum(gaps, 255).astype(np.uint64)
    whole = mix(span_codes(codes, offsets[:-1], offsets[1:])).astype("<u4")
    listed, ends = marks.astype("<u4").tobytes(), 4 * firsts
    return [listed[i:j] or x.tobytes() for i, j, x in zip(ends, ends[1:], whole)]


def fingerprints(texts: pa.Array) -> pa.Array:
    """Both lists of anchors in base64, parted by a full stop; long texts have only the first."""
    made = [base64.b64encode(x).decode() for x in anchors(texts, *LONG_ANCHORS)]
    short = np.flatnonzero(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) < SHORT)
    for i, x in zip(short, anchors(texts.take(pa.array(short)), *SHORT_ANCHORS)):
        made[i] += "." + base64.b64encode(x).decode()
    return pa.array(made, pa.string())


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace the text columns, the keys of ``columns``, by their fingerprints, named by its values.

    Whole texts count; null is like the empty text.  Equal texts have equal
    fingerprints.  A new column replaces another of its name.
    """
    texts, names = list(columns), list(columns.values())
    kept = [c for c in df.columns if c not in texts and c not in names]
    schema = T.StructType([*df.select(*(F.col(f"`{c}`") for c in kept)).schema, *(T.StructField(c, T.StringType()) for c in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, *texts):
            made = [fingerprints(batch.column(c)) for c in texts]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], [*kept, *names])

    return df.mapInArrow(run, schema)


def match(a: str, b: str) -> float:
    """The share of anchors with their distances that two fingerprints have in common, 0 to 1."""
    if a == b:
        return 1.0
    lists = [x.split(".") for x in (a, b)]
    last = min(map(len, lists)) - 1
    marks = [np.frombuffer(base64.b64decode(x[last]), "<u4") for x in lists]
    (x, n), (y, m) = (np.unique(v, return_counts=True) for v in marks)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = int(np.minimum(n[i], m[j]).sum())
    return 2 * both / (len(marks[0]) + len(marks[1]))


@F.pandas_udf(T.DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([match(x, y) for x, y in zip(a, b)], dtype="float64")


def likeness(a: Column, b: Column) -> Column:
    """How much of two documents agrees by their fingerprints, 0 to 1; 1 for equal ones."""
    return _likeness(a, b)
