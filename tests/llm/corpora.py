"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that collide with the operators' output and intermediate columns, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "score",
    "label",
    "toxic",
    "key",
    "fingerprint",
    "component_id",
    "size",
    "offset",
    "taken",
    "name",
    "words",
    "known",
    "path",
    "_salt",
    "a.b",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def words(count: int, seed: int) -> list[str]:
    """Generate `count` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(count: int, seed: int) -> str:
    """Generate `count` synthetic words formatted as ten-word sentences, three sentences per line."""
    tokens = words(count, seed)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, source]) tuples, adding `COLLIDING_COLUMN_NAMES`."""
    records = [
        (doc_id, text, None, *(rest or ["web"]), text and len(text) or 0)
        for doc_id, text, *rest in rows
    ]
    return spark.createDataFrame(records, COLUMNS).withColumns(
        {name: F.lit("mine") for name in COLLIDING_COLUMN_NAMES}
    )


def create_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a labels DataFrame from (doc_id, label) tuples."""
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank and very long texts, a very long word, null IDs and sources, and duplicates."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (903, generate_prose(150_000, 903)),
        (904, "x" * 200_000),
        (None, generate_prose(40, 905), None),
        (906, generate_prose(40, 906)),
        (906, generate_prose(40, 906)),
        (907, "日本語 🙂 \x00 end"),
    ]


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect a small DataFrame into a dict of rows keyed by `doc_id`."""
    return {row.doc_id: row for row in df.collect()}


def uses_python_udf(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
