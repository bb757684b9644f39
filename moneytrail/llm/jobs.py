"""Report jobs that each run one corpus operator over the full ``documents`` table of a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm.corpus import read_table, text_or_empty, words
from moneytrail.llm.decontamination import find_contamination
from moneytrail.llm.line_dedup import remove_repeated_chunks
from moneytrail.llm.mixing import schedule_round_robin, plan_mix
from moneytrail.llm.quality import BASE_METRICS, evaluate_quality
from moneytrail.llm.sharding import assign_shards
from moneytrail.llm.simhash import find_near_duplicates
from moneytrail.llm.substring_dedup import remove_repeated_passages
from moneytrail.llm.token_counts import count_tokens

SHARDS = 16
# Weight schedules: decreasing, increasing and peaking midway. Their mean weights over training are 3, 1 and 2.
CURRICULUM = ((4, 2), (0.5, 1.5), (1, 3, 1))
MIX_VOLUME = 1.5
MAX_EPOCHS = 2


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without line blocks seen earlier in the corpus, plus total and removed line counts."""
    deduplicated = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    return count_tokens(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, keeping identical texts in the same shard.

    ``law`` is the balancing metric. ``grown_shard`` is null because adding a shard would move every boundary.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.crc32(text_or_empty()).alias("text_crc32")
    )
    constant_columns = {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    sharded = assign_shards(docs, SHARDS).withColumns(constant_columns)
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component of near duplicates."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word ``benchmark`` passages, and hash the matched item ids."""
    annotated = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    item_columns = {
        "n_items": F.size("item_ids").cast("long"),
        "items_sha256": F.sha2(item_ids_csv, 256),
    }
    return annotated.withColumns(item_columns).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base and fertility metrics, whether it is kept, and any rejection reason."""
    fertility_metrics = [
        "script",
        "chars_per_token",
        "fallback_share",
        "mark_share",
        "token_entropy",
    ]
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *BASE_METRICS, "base_failed", "kept", "reason", *fertility_metrics
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as 50-word passages of earlier documents, and hash the remaining words."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("kept", words(text_or_empty())).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a curriculum of 150% of the corpus, ordered by first use.

    Positions run from 0 to 1 over the course of training, and are null for documents that are not sampled.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    planned = plan_mix(docs, schedule_round_robin(CURRICULUM), MIX_VOLUME, MAX_EPOCHS)
    first = F.array_min("positions").alias("first_position")
    last = F.array_max("positions").alias("last_position")
    report = planned.select(
        "doc_id", "size", "source_size", "target", "taken", first, last
    )
    return report.orderBy(F.asc_nulls_last("first_position"), "doc_id")
