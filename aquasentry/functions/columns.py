"""Column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on both batch and streaming plans; nothing calls Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_flag(c) -> Column:
    """1.0 when the text casts to boolean true, else 0.0 (null included).

    Spark's string-to-boolean cast trims surrounding white space and ignores
    case, accepting ``t``, ``true``, ``y``, ``yes`` and ``1`` as true.  This is
    the training-time encoding of the plant's on/off flags.
    """
    return F.when(_col(c).try_cast("boolean"), F.lit(1.0)).otherwise(F.lit(0.0))


def exact_flag(c) -> Column:
    """1.0 only for the exact text ``true``, else 0.0: the serving-time encoding."""
    return F.when(_col(c) == F.lit("true"), F.lit(1.0)).otherwise(F.lit(0.0))


def complete(cols: Iterable) -> Column:
    """True when every column is non-null and not NaN."""
    cond = F.lit(True)
    for c in cols:
        x = _col(c)
        cond = cond & x.isNotNull() & ~F.isnan(x)
    return cond


def non_negative(cols: Iterable) -> Column:
    """True when every column is >= 0 (callers combine it with ``complete``)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (_col(c) >= F.lit(0.0))
    return cond


def keyed_bucket(key, seed: int = 1234, buckets: int = 10000) -> Column:
    """Deterministic bucket of a key: md5 of ``'<key>:<seed>'``, first 8 hex digits, mod ``buckets``.

    Membership depends only on the key, never on partitioning or task order,
    so reruns and restarts give identical splits.
    """
    digest = F.md5(F.concat(_col(key).cast("string"), F.lit(f":{seed}")))
    word = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(word, F.lit(buckets))


def double_text(c) -> Column:
    """A double as Spark prints it (``4.0``, ``1.0E7``, ``NaN``), or '' when null."""
    return F.coalesce(_col(c).cast("double").cast("string"), F.lit(""))


def verdict_text(scenario, label, prediction) -> Column:
    """``scenario,label,prediction`` with empty parts for nulls, e.g. ``7.0,,1.0``."""
    return F.concat_ws(",", double_text(scenario), double_text(label), double_text(prediction))


# White space stripped by ``trimmed``: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def trimmed(c) -> Column:
    """Strip white space (a trailing carriage return included) from both ends, without a regex."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))
