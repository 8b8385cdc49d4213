"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hivewatch.session import checkpoint_root

# ASCII white space: the characters that separate words.
WHITE = " \t\n\x0b\f\r"
# What separates lower-cased words: all of ASCII but digits and the letters a to z.
_NOT_LETTERS = "".join(c for c in map(chr, range(128)) if not (c.isdigit() or c.islower()))

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Whether Spark removes a query's shuffle files when the query ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    Catalyst inlines a projected column wherever it is used, also into lambdas that run per
    array element; a lambda's own variable is bound to the computed value.
    """
    return F.transform(F.array(value), use)[0]


def words(text: Column, separators: str = WHITE) -> Column:
    """The words of a text in order: its runs of other characters than ``separators``."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(separators))
    return let(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>"))
               .otherwise(F.split(t, f"[{separators}]+")))


def letter_words(text: Column) -> Column:
    """Lower-cased words: runs of digits, letters a to z and non-ASCII characters."""
    spaces = " " * (len(_NOT_LETTERS) - len(_UPPER))
    others = "".join(c for c in _NOT_LETTERS if c not in _UPPER)
    return words(F.translate(text, _UPPER + others, _UPPER.lower() + spaces), " ")


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case; every other character unchanged."""
    return F.translate(text, _UPPER, _UPPER.lower())


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` set, each computed exactly once per row.

    The columns pass a one-row generator, below which Catalyst cannot inline them.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c not in columns]
    return df.select(*kept, F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed and stored in the cluster's shared checkpoint folder.

    Later steps read the stored rows, also after executors were lost, instead of repeating
    the work that led to them.  So the shuffle files of that work go at once, and a long job
    doesn't fill the executors' disks.
    """
    checkpoint_root(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, None)
    conf.set(CLEANUP, "true")
    try:
        own = df.select("*")    # takes the setting along; ``df`` itself may be computed again
    finally:
        conf.unset(CLEANUP) if before is None else conf.set(CLEANUP, before)
    return own.checkpoint()


def small(df: DataFrame, most: int = 32 << 20) -> DataFrame:
    """``df``, which must be ``cut``, marked for broadcast if its rows take at most ``most`` bytes as text.

    What joins it then keeps its place, however many rows share a key.  A larger ``df`` is shuffled.
    """
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= most else df


def by_bytes(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose last column, of texts or lists, holds at most ``most`` bytes or items.

    A single longer row stays whole.
    """
    column = batch.column(batch.num_columns - 1)
    length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    ends = np.r_[0, np.cumsum(length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))]
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop
