"""Helpers for running text UDFs over Arrow batches and broadcasting vocabularies to executors."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

MAX_VOCABULARY_BYTES = 64 << 20


def apply_text_udf(
    func: Callable[[bytes], Any], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of ``text`` as an Arrow UDF. ``text`` must not be null."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        # Python objects are several times larger than their Arrow form, so convert only a few rows at a time.
        chunks = (
            texts.slice(start, 128).to_pylist()
            for start in range(0, max(len(texts), 1), 128)
        )
        return pa.concat_arrays(
            [pa.array(list(map(func, chunk)), arrow_type) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()(
        text.cast("binary")
    )


def resolve_vocabulary_path(name: str) -> Path:
    """Return the path to a vocabulary file, resolving a bare filename against ``$TOKENIZER_DIR``."""
    return (
        Path(name) if os.path.dirname(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )


def broadcast_vocabulary(
    spark: SparkSession, name: str, loader: Callable[[bytes], Any]
) -> Callable[[], Any]:
    """Check the file's size, broadcast it, and return a getter that caches ``loader(content)`` per worker."""
    path = resolve_vocabulary_path(name)
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    broadcast = spark.sparkContext.broadcast({"content": path.read_bytes()})

    def get_or_load() -> Any:
        cache = broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = loader(cache["content"])
        return cache["loaded"]

    return get_or_load


class WordCache(dict):
    """Bounded memoization cache keyed by word. Long words are not cached, and the cache is cleared when full."""

    def __init__(
        self,
        compute: Callable[[Any], Any],
        max_words: int = 340_000,
        max_length: int = 48,
    ):
        super().__init__()
        self._compute = compute
        self._max_words = max_words
        self._max_length = max_length

    def __missing__(self, word: Any) -> Any:
        value = self._compute(word)
        if len(word) <= self._max_length:
            if len(self) >= self._max_words:
                self.clear()
            self[word] = value
        return value
