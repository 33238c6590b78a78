"""Quality rules with a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and
one bit per failed rule, so that a policy (a named set of rules) can be applied,
replaced or compared with others without reading the texts again.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from retailscope.llm.arrow import text_chunks, with_columns
from retailscope.llm.text import read_table

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_lower", "n_shouts",
)
_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))

#: Rules by name, in bit order; new rules go at the end. True means failed.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "n_upper > n_lower or 10 * n_shouts > 3 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}
#: Policies by version: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "prose-1": tuple(RULES),
}


def _measure(text: str) -> tuple[int, ...]:
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        found, covered = Counter(triples), 0  # covered: words before it are counted
        for i, triple in enumerate(triples):
            if found[triple] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    without = lambda drop: len(data) - len(data.translate(None, drop))
    return (
        len(words),
        len(text) - without(_SPACE),
        without(_SYMBOLS),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        without(_UPPER),
        without(_LOWER),
        data.count(b"!"),
    )


def _measured(batches):
    for batch, texts in text_chunks(batches, "text"):
        columns = zip(*map(_measure, texts))
        yield batch, [pa.array(c, pa.int64()) for c in columns]


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def rejected(failed: Column, policy: str) -> Column:
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def ledger(documents: DataFrame) -> DataFrame:
    """``documents`` with the MEASURES and ``failed``, the bits of the failed RULES.

    Reads the column text; all other columns stay, except that columns named
    like a measure are replaced. A null or blank text has no words and fails
    ``few_words``. Repeated rows are judged alike.
    """
    measured = with_columns(documents, {m: LongType() for m in MEASURES}, _measured)
    bits = [f"(case when {test} then {1 << i}L else 0L end)" for i, test in enumerate(RULES.values())]
    return measured.withColumn("failed", F.expr(" | ".join(bits)))


def ablation(judged: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects."""
    counted = judged.groupBy(F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")).agg(
        F.count(F.lit(1)).alias("n")
    )
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]])
    return (
        counted.select("bits", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("rejected_alone"),
        )
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base and the prose policy."""
    judged = ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rejected(F.col("failed"), "base").alias("base_failed"),
        (~rejected(F.col("failed"), "prose-1")).alias("kept"),
        "failed",
    )
