"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, and all but the last return the input columns, including
any extra ones. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm.corpus import read_table, working_tables
from moneytrail.llm.decontamination import drop_contaminated
from moneytrail.llm.jobs import CURRICULUM, MAX_EPOCHS, MIX_VOLUME, SHARDS
from moneytrail.llm.mixing import schedule_round_robin, mix_sources
from moneytrail.llm.quality import drop_low_quality
from moneytrail.llm.sharding import assign_shards
from moneytrail.llm.simhash import drop_near_duplicates
from moneytrail.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or fertility bounds, including null and empty texts."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated rows and exact or near-duplicate texts, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat rows according to the curriculum, in training order. Texts with no words are excluded."""
    return mix_sources(docs, schedule_round_robin(CURRICULUM), MIX_VOLUME, MAX_EPOCHS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns so that reading the shards in order follows the curriculum.

    The two copies of a document must stay an epoch apart, so each row is treated as its own group.
    """
    position = _storage_position(docs)
    return assign_shards(docs, SHARDS, order=position, group=position)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = [stage for _, stage in STAGES]
    with working_tables(spark) as scratch:
        for stage in upstream_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _storage_position(docs: DataFrame) -> Column:
    """Return each row's position in its sorted source Parquet files, or ``doc_id`` if there is no file metadata."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return F.col("doc_id")
    # Spark zero-pads part numbers to only five digits, so sort by name length first to handle 100,000+ files.
    file_name = metadata["file_name"]
    return F.struct(
        F.length(file_name).alias("length"),
        file_name.alias("file"),
        metadata["row_index"].alias("row"),
    )
