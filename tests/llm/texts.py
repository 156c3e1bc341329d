"""Synthetic documents and simple reference implementations for testing the operators."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from namesake.llm.tokens import tokenizer_file

Row = tuple[int | None, str | None]

_SYLLABLES = "ka lo mi ne su ta ré ñu vi zo".split()
_WORDS = [
    a + b + c
    for a in _SYLLABLES
    for b in ["", *_SYLLABLES]
    for c in ("", "n", "stration")
]
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score",
    "rank",
    "row_key",
    "bucket",
    "hash",
    "start",
    "group",
    "origin",
    "a.b",
)


def make_prose(seed: int, n_words: int) -> str:
    weights = [1 / (rank + 3) for rank in range(len(_WORDS))]
    return " ".join(random.Random(seed).choices(_WORDS, weights, k=n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "One"),
    (9005, "ÉCOLE école\u00a0x 東京 🙂\x00 it's  <|endoftext|>\n\n end. "),
    (9006, make_prose(9006, 6000)),
    (9007, "x" * 3000),
    (9008, make_prose(9008, 30)),
    (9008, make_prose(9008, 30)),
    (9008, make_prose(9009, 30)),
    (None, make_prose(9010, 30)),
    (None, None),
    (-(2**63), make_prose(9011, 30)),
]


def table(
    spark: SparkSession, rows: Iterable[Row], id_column: str = "doc_id"
) -> DataFrame:
    """Build an (`id_column`, `text`) DataFrame with extra columns to test name collisions."""
    ids, texts = list(zip(*rows)) or ([], [])
    columns = {
        id_column: pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(ids), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(pa.table(list(zip(*rows)) or [[], []], schema=schema))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def words(text: str | None, separators: str = string.whitespace) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(f"[^{re.escape(separators)}]+", lowered)


def tokenize_texts(
    name: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    encode = Tokenizer.from_file(tokenizer_file(name)).encode
    return [
        [*encode(text or "", add_special_tokens=False).ids, end_id] for text in texts
    ]
