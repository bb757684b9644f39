"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    _key _fact _repeat _block _salt _measures doc start end row words window group place first count position
    value anchor origin bits a.b
""".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema. Missing trailing values are null."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from ``(doc_id, text[, lang, source])`` rows, adding a map and columns with conflicting names."""
    extra_cols = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES} | {
        "tags": F.create_map(F.lit("a"), F.lit(1))
    }
    return table(spark, rows, DOCUMENT_SCHEMA).withColumns(extra_cols)


def intact(df: DataFrame) -> list:
    """Collect ``df``, asserting that the extra columns from ``make_documents_df`` are unchanged."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    assert all(row["tags"] == {"a": 1} for row in rows)
    assert len(set(df.columns)) == len(df.columns)
    return rows


def random_text(seed: int, num_words: int, vocabulary: int = 10**6) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_table_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a dataset's Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def doc_id_sort_key(doc_id: int | None) -> float:
    """Return a sort key that orders document ids with nulls last."""
    return float("inf") if doc_id is None else doc_id


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` contains a Python operator."""
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
