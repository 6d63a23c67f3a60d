"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rigsight.llm.corpus import SCHEMAS

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta vé wi xo zü".split()
_WORDS = [a + b + c for c in ["", *_SYLLABLES] for b in _SYLLABLES for a in _SYLLABLES]
_ZIPF_WEIGHTS = [1 / (rank + 3) for rank in range(len(_WORDS))]


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(_WORDS, _ZIPF_WEIGHTS, k=n_words))


def replace_words(text: str, interval: int, seed: object = 0) -> str:
    """Replace one in every ``interval`` words with a new token."""
    return " ".join(
        f"new{seed}x{i}" if i % interval == interval // 2 else word
        for i, word in enumerate(text.split())
    )


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("ß", "ss"))


def make_document(doc_id, text, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


# Covers nulls in every column, texts without words, a very long text, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    make_document(9001, None),
    make_document(9002, None, None, None),
    make_document(9003, ""),
    make_document(9004, ""),
    make_document(9005, " \n\t\r\n"),
    make_document(9006, "?! … —"),
    make_document(9007, "lonely", None),
    make_document(9008, generate_text("long", 60_000), source=None),
    make_document(9009, "x" * 50_000),
    make_document(9010, generate_text("twice", 40)),
    make_document(9010, generate_text("twice", 40)),
    make_document(9011, generate_text("first", 40)),
    make_document(9011, generate_text("second", 40)),
    make_document(None, generate_text("nameless", 40)),
    make_document(-5, "日本語の文。 émoji 😀\u00a0and\u2003wide spaces\x00nul"),
]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS["documents"]).coalesce(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with intermediate columns or require quoting."""
    return df.withColumns(
        {name: lit("mine") for name in ("original", "digest", "key", "a.b c", *names)}
    )


def preserves_extra_columns(df: DataFrame) -> bool:
    return df.select("original", "digest", "key", "`a.b c`").distinct().collect() == [
        ("mine",) * 4
    ]


def has_no_python_udfs(df: DataFrame) -> bool:
    return not re.search(
        "EvalPython|InPandas|InArrow",
        df._jdf.queryExecution().executedPlan().toString(),
    )
