"""An index for checking which rows of a batch already exist in a large table, without scanning the table.

The index stores one digest per row in Parquet files with small pages. For a small batch, the index is sorted and
predicate pushdown reads one page per digest. A larger batch scans the digests, but never the table rows.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.operators.joins import prefilter_by_batch
from moneytrail.session import cached, configured
from moneytrail.storage.scratch import ScratchSpace

MAX_PUSHED_KEYS = 4_096
# Parquet expands a pushed-down IN list into nested predicates, so each scan's list must be short.
KEYS_PER_SCAN = 256
ROWS_PER_PAGE = 512
# Limits the number of directories to list during a long series of large batches.
MAX_UNSORTED_RUNS = 16
_IN_FILTER_PUSHDOWN_CONF = {
    "spark.sql.parquet.pushdown.inFilterThreshold": KEYS_PER_SCAN
}
_PARQUET_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": ROWS_PER_PAGE,
    "parquet.enable.dictionary": False,
}
_DIGEST_SCHEMA = "_key long, _rest binary"


class _IndexRun(NamedTuple):
    scratch: ScratchSpace
    path: str
    rows: int
    is_sorted: bool


class DigestIndex:
    """An index of a table's row digests, built once per job on shared storage and updated incrementally.

    Pending digests are flushed as a run on the next lookup. A large batch scans all runs anyway, so
    they are left as they are. For a small batch, the new run is sorted and merged with earlier runs that are
    unsorted or at most twice its size. This keeps the number of sorted runs logarithmic.
    """

    def __init__(self, rows: DataFrame):
        self._columns = rows.columns
        self._runs: list[_IndexRun] = []
        # Deduplicate, since a heavily repeated row would make its digest a hot key.
        self._unwritten = [self._digests(rows).distinct()]
        self._unwritten_rows = rows.count()

    def add(self, rows: DataFrame) -> None:
        """Index distinct ``rows``, which should be cheap to count and must stay readable until the next batch."""
        if row_count := rows.count():
            self._unwritten.append(self._digests(rows))
            self._unwritten_rows += row_count

    def close(self) -> None:
        """Delete the index files."""
        while self._runs:
            self._runs.pop().scratch.close()

    @contextmanager
    def absent(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows of ``batch_df`` that are not in the index. Evaluate them inside the ``with`` block.

        The batch is computed once. For a large batch, only its digests are joined to the index, so the full rows
        need no shuffle if few of them match.
        """
        digest_columns = ["_key", "_rest"]
        with ExitStack() as stack, configured(
            batch_df.sparkSession, _IN_FILTER_PUSHDOWN_CONF
        ):
            hashed_df = stack.enter_context(cached(self._with_digests(batch_df)))
            keys = sorted(
                key for (key,) in hashed_df.select("_key").take(MAX_PUSHED_KEYS + 1)
            )
            self._write_run(batch_df, sort=len(keys) <= MAX_PUSHED_KEYS)
            index_df = _read(batch_df, self._runs)
            if len(keys) > MAX_PUSHED_KEYS:
                candidates_df = prefilter_by_batch(index_df, hashed_df, ["_key"])
                scratch = stack.enter_context(ScratchSpace(batch_df.sparkSession))
                matched_df = scratch.save(
                    candidates_df.join(
                        hashed_df.select(*digest_columns), digest_columns, "left_semi"
                    )
                )
            else:
                matched_df = _filter_by_keys(index_df, keys)
            yield hashed_df.join(matched_df, digest_columns, "left_anti").drop(
                *digest_columns
            )

    def _write_run(self, batch_df: DataFrame, sort: bool) -> None:
        """Flush pending digests to a new run. With ``sort``, all unsorted runs are also merged and sorted."""
        num_unsorted = sum(not run.is_sorted for run in self._runs)
        if not self._unwritten and not (sort and num_unsorted):
            return
        sort = sort or num_unsorted >= MAX_UNSORTED_RUNS
        row_count = self._unwritten_rows
        retained_runs = list(self._runs)
        merged_runs = []
        while (
            sort
            and retained_runs
            and (
                not retained_runs[-1].is_sorted
                or retained_runs[-1].rows <= 2 * row_count
            )
        ):
            row_count += retained_runs[-1].rows
            merged_runs.append(retained_runs.pop())
        digests_df = reduce(
            DataFrame.union,
            self._unwritten + ([_read(batch_df, merged_runs)] if merged_runs else []),
        )
        digests_df = digests_df.distinct().orderBy("_key") if sort else digests_df

        scratch = ScratchSpace(digests_df.sparkSession)
        run = _IndexRun(scratch, scratch.new_path(), row_count, sort)
        digests_df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(run.path)
        self._runs, self._unwritten, self._unwritten_rows = [*retained_runs, run], [], 0
        for merged_run in merged_runs:
            merged_run.scratch.close()

    def _digests(self, rows: DataFrame) -> DataFrame:
        return self._with_digests(rows).select("_key", "_rest")

    def _with_digests(self, rows: DataFrame) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0, so these equal values get the same digest.
        double_columns = {name for name, dtype in rows.dtypes if dtype == "double"}
        values = [
            (F.col(name) + 0.0).alias(name) if name in double_columns else name
            for name in self._columns
        ]
        digest = F.sha2(F.to_json(F.struct(*values)), 256)
        key = F.conv(digest.substr(1, 15), 16, 10).cast("long")
        return rows.withColumns({"_key": key, "_rest": F.unhex(digest.substr(16, 24))})


def _filter_by_keys(index_df: DataFrame, keys: Sequence[int]) -> DataFrame:
    in_lists = [
        ", ".join(map(str, keys[i : i + KEYS_PER_SCAN]))
        for i in range(0, len(keys), KEYS_PER_SCAN)
    ]
    return reduce(
        DataFrame.union,
        [index_df.filter(f"_key IN ({in_list})") for in_list in in_lists],
        index_df.limit(0),
    )


def _read(batch_df: DataFrame, runs: Sequence[_IndexRun]) -> DataFrame:
    return batch_df.sparkSession.read.schema(_DIGEST_SCHEMA).parquet(
        *[run.path for run in runs]
    )
