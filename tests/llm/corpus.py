"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from ledgercast.sources.tables import small_table

SYLLABLES = "an ble er he in ly nd on ou re sh st th ti wh".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\ufeffÄ é\u00a0ß 漢字 😀\x00\x1c",
    "a\x0bb\x0cc d e f",
    "x" * 3000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return small_table(spark, rows, schema).repartition(3)


def documents(spark: SparkSession, texts) -> DataFrame:
    return table(spark, list(enumerate(texts)))
