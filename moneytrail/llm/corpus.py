"""Shared helpers for corpus operators: word splitting, document keys and joining results back to rows."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneytrail.llm.bloom import split_by_bloom_filter
from moneytrail.operators.joins import join_lookup
from moneytrail.session import configured
from moneytrail.storage.scratch import ScratchSpace, materialize

MAX_DOC_ID = 2**63 - 1
# Hot key threshold. Keys with more rows are numbered across multiple tasks, with the same result.
HOT_REPEATS = 50_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a dataset directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a scratch space that cleans up shuffle files after each table is written, to limit disk usage."""
    eager_cleanup = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with configured(spark, eager_cleanup), ScratchSpace(spark) as scratch:
        yield scratch


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.array_remove(F.split(text, r"\s+"), "")


def doc_key() -> Column:
    """Return the document key, a struct of non-null fields that sorts by ``id``."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        F.coalesce(doc_id, F.lit(MAX_DOC_ID)).alias("id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def constant_array(values: Sequence[object], element_type: str) -> Column:
    """Build an array of numbers or plain words from one literal, keeping planning cheap for thousands of values."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def annotate(
    docs: DataFrame,
    annotations: DataFrame,
    derive_columns: Callable[[Column, Column], Mapping[str, Column]],
    key: Column | None = None,
    sparse: bool = False,
    counted_in: str | None = None,
) -> DataFrame:
    """Left join ``annotations`` to ``docs`` and add the columns from ``derive_columns(annotation, row_index)``.

    The first column of ``annotations`` is the join key and must be unique. ``annotation`` is the matching
    row as a struct, or null. ``row_index`` is the zero-based row number among rows sharing an annotation.
    With ``sparse``, a Bloom filter lets most unmatched rows skip the join, trading a shuffle for a second scan.

    If ``row_index`` is used, set ``counted_in`` to the ``annotations`` column holding each key's row count, so
    hot keys can be spread across tasks. Otherwise no row numbers are computed and AQE handles join skew.
    """
    key_col, annotation_col, index_col = [
        unique_column_name(docs, name) for name in ("key", "fact", "repeat")
    ]
    lookup = annotations.select(
        F.col(annotations.columns[0]).alias(key_col),
        F.struct("*").alias(annotation_col),
    )
    # Break ties on the other columns so row numbers are deterministic across task retries.
    tiebreaker = F.struct(
        *[quoted(name) for name in docs.columns if name != "text"]
    ).cast("string")
    row_index = F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)) - 1

    # Stored keys have nullable fields. An implicit cast in the join would force a second shuffle for the window.
    keyed = docs.withColumn(
        key_col,
        (doc_key() if key is None else key).cast(annotations.schema[0].dataType),
    )
    keyed, unmatched = (
        split_by_bloom_filter(keyed, key_col, annotations) if sparse else (keyed, None)
    )
    if (
        counted_in is None
        or annotations.filter(F.col(counted_in) > HOT_REPEATS).isEmpty()
    ):
        joined = keyed.join(lookup, key_col, "left").withColumn(index_col, row_index)
    else:
        count = F.coalesce(F.col(annotation_col)[counted_in], F.lit(0))
        salted = materialize(
            join_lookup(
                keyed,
                lookup,
                key_col,
                "left",
                frequencies_from=lookup,
                weight=F.max(count),
            )
        )
        hot_rows = _add_row_number_by_range(
            salted.filter(count > HOT_REPEATS), key_col, tiebreaker, index_col
        )
        joined = (
            salted.filter(count <= HOT_REPEATS)
            .withColumn(index_col, row_index)
            .unionByName(hot_rows)
        )
    if sparse:
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return joined.withColumns(
        dict(derive_columns(F.col(annotation_col), F.col(index_col)))
    ).drop(key_col, annotation_col, index_col)


def _add_row_number_by_range(
    rows: DataFrame, key: str, order: Column, number: str
) -> DataFrame:
    """Add a zero-based row number per ``key`` to materialized ``rows``, as the column ``number``.

    Range partitioning spreads the work across tasks, even when rows are identical.
    """
    partition_col = unique_column_name(rows, "part")
    partitioned = rows.withColumn(
        partition_col, F.monotonically_increasing_id()
    ).repartitionByRange(key, order, partition_col)
    partitioned = materialize(
        partitioned.withColumn(partition_col, F.spark_partition_id())
    )
    counts = partitioned.groupBy(key, partition_col).agg(F.count("*").alias(number))
    offsets = counts.withColumn(
        number,
        F.sum(number).over(Window.partitionBy(key).orderBy(partition_col))
        - F.col(number),
    )
    local_index = (
        F.row_number().over(Window.partitionBy(key, partition_col).orderBy(order)) - 1
    )
    return (
        partitioned.join(offsets, [key, partition_col])
        .withColumn(number, F.col(number) + local_index)
        .drop(partition_col)
    )


def filter_by_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    predicate: Callable[[Column, Column], Column],
    counted_in: str | None = None,
) -> DataFrame:
    """Filter ``docs`` by ``predicate(annotation, row_index)`` using sparse ``annotations``. Rows are not modified."""
    keep_col = unique_column_name(docs, "kept")
    flagged = annotate(
        docs,
        annotations,
        lambda *args: {keep_col: predicate(*args)},
        sparse=True,
        counted_in=counted_in,
    )
    return flagged.filter(F.col(keep_col)).drop(keep_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name`` prefixed with enough underscores to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    return unique_column_name(df, name) if name in existing_names else name


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can contain dots and other special characters."""
    return "`" + name.replace("`", "``") + "`"
