"""Helpers shared by the text operators: word splitting and columns computed from whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dailycast.session import fresh_folder

#: Byte table for search words: A-Z in lower case, every other ASCII character but letters and digits a space.
SEARCH_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
#: Byte table that lower-cases A-Z only.
LOWER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Odd multiplier of the polynomial hashes over word sequences, and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
#: Distinct words a task remembers before it starts its table anew.
REMEMBERED_WORDS = 300_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def search_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters; none for null."""
    return text.translate(SEARCH_BYTES).split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, unchanged; none for null."""
    return text.split() if text else []


def with_text_columns(
    docs: DataFrame,
    outputs: str,
    start: Callable[[], Callable[..., tuple]],
    inputs: tuple[str, ...] = ("text",),
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """``docs`` with columns computed row by row from whole texts.

    ``start()`` runs once per task and returns the function of one row; it takes
    the ``inputs`` (strings as UTF-8 bytes) and returns one value per column of the
    DDL string ``outputs``. A column of ``docs`` with the name of an output is
    replaced. Columns in ``drop`` are read but not returned.
    """
    new = StructType.fromDDL(outputs)
    replaced = {n.lower() for n in new.names}
    kept = [f for f in docs.schema if f.name.lower() not in replaced and f.name not in drop]
    kept_names = [f.name for f in kept]
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(batch.schema.get_field_index(n)) for n in inputs]
            values = [
                (c.cast(pa.binary()) if pa.types.is_string(c.type) else c).to_pylist() for c in columns
            ]
            rows = [compute(*row) for row in zip(*values)]
            arrays = [batch.column(batch.schema.get_field_index(n)) for n in kept_names]
            arrays += [pa.array(column, type=t) for column, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(arrays, names=kept_names + new.names)

    needed = [c for c in docs.columns if c in kept_names or c in inputs]
    return docs.select(*needed).mapInArrow(run, StructType(kept + list(new)))


class WordCodes(dict):
    """64-bit codes of words, remembered for one task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        """The codes of ``words`` as an unsigned array."""
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def scrambled(codes: np.ndarray) -> np.ndarray:
    """The codes with their bits mixed, so that any of them can order or group the values."""
    codes = codes ^ (codes >> np.uint64(32))
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    codes = codes ^ (codes >> np.uint64(32))
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


class SequenceCodes:
    """Codes of runs of consecutive words, from prefix sums of one polynomial over the whole text."""

    def __init__(self) -> None:
        self.powers = np.ones(1, np.uint64)
        self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = max(n, 2 * len(self.powers), 4096)
            for name, base in (("powers", FACTOR), ("inverses", INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def sums(self, codes: np.ndarray) -> np.ndarray:
        """Prefix sums to hand to ``runs``."""
        self._grow(len(codes) + 1)
        out = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.powers[: len(codes)], out=out[1:])
        return out

    def runs(self, sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Codes of the words from ``first`` up to but not including ``last``, elementwise."""
        return scrambled((sums[last] - sums[first]) * self.inverses[first] + (last - first).astype(np.uint64))

    def windows(self, codes: np.ndarray, width: int) -> np.ndarray:
        """Codes of every run of ``width`` consecutive words."""
        n = len(codes) - width + 1
        if n <= 0:
            return np.empty(0, np.uint64)
        sums = self.sums(codes)
        return scrambled((sums[width:] - sums[:-width]) * self.inverses[:n] + np.uint64(width))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared root and read again, which cuts its lineage."""
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def to_rows(docs: DataFrame, schema: str, start: Callable[[], Callable[[pa.RecordBatch], list | None]]) -> DataFrame:
    """Rows of ``schema`` made from batches of ``docs``; ``start()`` returns the function of one batch.

    It returns one array per column, or None for no rows.
    """
    fields = StructType.fromDDL(schema)
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            columns = compute(batch) if batch.num_rows else None
            if columns is not None:
                arrays = [pa.array(c, type=t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays(arrays, names=fields.names)

    return docs.mapInArrow(run, fields)


def signed(codes: np.ndarray) -> np.ndarray:
    """The same 64 bits as signed integers, Spark's bigint."""
    return codes.view(np.int64)


def least_count(counts: DataFrame, most_rows: int) -> int:
    """The least count, a power of two, that at most ``most_rows`` rows of ``counts`` reach with their ``n``."""
    sizes = {r["size"]: r["count"] for r in counts.groupBy(F.length(F.bin("n")).alias("size")).count().collect()}
    size, left = max(sizes, default=0) + 1, most_rows
    while size > 1 and sizes.get(size - 1, 0) <= left:
        size -= 1
        left -= sizes.get(size, 0)
    return 1 << size - 1
