"""Column expressions and small helpers shared by the text operators.

A word is a run of characters other than the six ASCII white-space
characters (space and U+0009 to U+000D); other Unicode spaces belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_BREAKS = "\t\n\x0b\x0c\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    spaced = F.translate(F.coalesce(text, F.lit("")), _BREAKS, " " * len(_BREAKS))
    return F.array_remove(F.split(spaced, " "), "")


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case; every other character is left alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def in_chunks(frames: Iterator[pd.DataFrame], text: str, limit: int = 1 << 21) -> Iterator[pd.DataFrame]:
    """Cuts batches so that each holds about ``limit`` characters (one longer text stays whole)."""
    for frame in frames:
        sizes = frame[text].str.len().fillna(0).to_numpy(dtype="int64")
        if not len(sizes):
            continue
        group = (sizes.cumsum() - sizes) // limit
        for _, part in frame.groupby(group, sort=True):
            yield part.reset_index(drop=True)


#: Byte tables that lower-case A to Z and blank what separates words. In UTF-8 every byte of a character
#: beyond ASCII is 128 or more, so such characters stay whole.
_LOWER = bytes(range(256)).lower()
SPACED_WORDS = bytes(32 if b in b" \t\n\x0b\x0c\r" else b for b in _LOWER)
PLAIN_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in _LOWER)


def byte_texts(batch: pa.RecordBatch, text: str = "text") -> Iterator[bytes]:
    """The texts of a batch as UTF-8, one at a time; null as empty."""
    for value in batch.column(batch.schema.get_field_index(text)).cast(pa.binary()):
        yield value.as_py() or b""


def word_lists(text: bytes, table: bytes, overlap: int = 0, size: int = 1 << 20) -> Iterator[tuple[list[bytes], int]]:
    """The words of a text in lists of about ``size`` bytes, so that a very long text takes bounded memory.

    ``table`` blanks the separators. Each list begins with the last ``overlap``
    words of the one before; the second value tells how many these are.
    """
    data, held, start = text.translate(table), [], 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        words = held + data[start:end].split()
        yield words, len(held)
        held, start = words[max(0, len(words) - overlap) :], end
