"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' internal columns or need quoting when referenced.
CONFLICTING_COLUMNS = (
    *"key group size count bytes rows offset range blob place location fingerprint draw weight target".split(),
    *"kept n_words features id rules part a b _key0 _place0 _listed0 _plan0 _mix0 _member0 _blob0 _chunk0".split(),
    "dotted.name",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "two words",
    "no\xa0break\x1cjoins these",
    "\N{PACKAGE} É É É\n",
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: Random, num_words: int) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    tokens = []
    for _ in range(num_words):
        word = "".join(
            rng.choice("bdgklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(1, 4))
        )
        starts_sentence = not tokens or "." in tokens[-1]
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        tokens.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(tokens).strip()
