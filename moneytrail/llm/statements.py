"""DuckDB reference queries that define the expected output of two jobs, for comparison in tests."""

from pathlib import Path

BENCHMARK_OVERLAP_SQL = (
    Path(__file__).with_name("benchmark_overlap.sql").read_text(encoding="utf-8")
)
DEDUPLICATED_PASSAGES_SQL = (
    Path(__file__).with_name("deduplicated_passages.sql").read_text(encoding="utf-8")
)
