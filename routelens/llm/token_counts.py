"""Token totals by source, language and tokenizer version, kept by signed changes.

Documents enter with positive counts and leave with negative ones; a revised
document is its old count withdrawn and its new one added. A batch of changes is
summed first and then committed to a ledger folder under its own id. Committing
the same batch again changes nothing, also after a crash or in two runs at once:
each attempt writes a folder of its own, and totals read one finished attempt a
batch.

Null sources and languages are groups of their own. Null and empty texts count as
documents without tokens.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelens.llm.packing import ByteTokenizer

KEYS = ("source", "lang", "tokenizer")
LEDGER = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """Each document's source, lang and token count under a tokenizer file."""

    def counted(texts: pa.Array) -> pa.Array:
        encode = ByteTokenizer(tokenizer).encode
        return pa.array(np.fromiter((len(encode(t.as_py() or "")) for t in texts), np.int64, len(texts)))

    return docs.select(
        docs["doc_id"],
        docs["source"],
        docs["lang"],
        F.lit(version).alias("tokenizer"),
        F.arrow_udf(counted, "long")(docs["text"]).alias("tokens"),
    )


def signed(counts: DataFrame, sign: int) -> DataFrame:
    """Counted documents as additions (1) or withdrawals (-1)."""
    return counts.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (sign * F.col("tokens")).alias("tokens"))


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """What turns the totals of `before` into those of `after`: inserts have no
    row before, deletes none after, and unchanged documents cancel out."""
    parts = [signed(c, s) for c, s in ((before, -1), (after, 1)) if c is not None]
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]


def _finished(spark: SparkSession, ledger: str) -> dict[str, str]:
    """One finished attempt's folder for each committed batch."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{ledger}/*/*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    attempts = sorted((f.getPath().getParent().toString() for f in found), reverse=True)
    return {a.rsplit("/", 2)[-2]: a for a in attempts}


def commit(signed_rows: DataFrame, ledger: str, batch: str) -> bool:
    """Add a batch of signed rows to the ledger; False if it was there already."""
    if batch in _finished(signed_rows.sparkSession, ledger):
        return False
    summed = signed_rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    summed.where("documents != 0 or tokens != 0").write.parquet(f"{ledger}/{batch}/{uuid.uuid4().hex}")
    return True


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Current documents and tokens of each source, language and tokenizer version."""
    folders = list(_finished(spark, ledger).values())
    rows = spark.read.schema(LEDGER).parquet(*folders) if folders else spark.createDataFrame([], LEDGER)
    summed = rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents != 0 or tokens != 0")
