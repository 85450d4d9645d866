"""Plain helpers that brute-force versions share."""

import os
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, rows, partitions=3):
    """Documents of (doc_id, text), with columns whose names operators use themselves."""
    odd = [(i, t, "x", 7, "y", "z") for i, t in rows]
    return spark.createDataFrame(odd, "doc_id long, text string, key string, n_words int, a string, root string").repartition(partitions)
