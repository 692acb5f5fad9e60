"""Pipeline that converts raw documents to token ids in training order.

Each stage takes the Spark session, the previous stage's output, and the input table directory (for the labels).
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, jobs
from tallyhouse.llm.classifiers import score
from tallyhouse.llm.curriculum import plan_curriculum
from tallyhouse.llm.jaccard import jaccard_join, deduplicate_by_class
from tallyhouse.llm.quality import fit_quality
from tallyhouse.llm.toxicity import fit_toxicity
from tallyhouse.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold. Keeps all if either label class is missing."""
    model = fit_toxicity(docs, jobs.read_training_labels(spark, sf_dir))
    return docs.filter(score(docs, model) < jobs.TOXICITY_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold. Keeps all if either label class is missing."""
    model = fit_quality(docs, jobs.read_training_labels(spark, sf_dir))
    return docs.filter(score(docs, model) >= jobs.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per cluster. Documents with no words are all kept."""
    return deduplicate_by_class(docs, jaccard_join(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort documents into training order. Each appears up to three times; documents with no words are dropped."""
    return plan_curriculum(docs, jobs.schedule_in_turn).arrange(
        docs, with_positions=False
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and token count. Null text produces no tokens.

    Spark does not guarantee file read order, so each row records its input position: sort by ``stream_order`` to train.
    """
    stream_order = F.struct(
        F.regexp_extract(F.input_file_name(), "part-([0-9]+)[^/]*$", 1)
        .try_cast("int")
        .alias("shard"),
        F.input_file_block_start().alias("block"),
        (F.monotonically_increasing_id() % (1 << 33)).alias("row_no"),
    )
    encoded_df = bpe.encode(
        docs.withColumn("stream_order", stream_order), jobs.load_standard_vocabulary()
    )
    return encoded_df.selectExpr(
        "doc_id",
        "source",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "stream_order",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared scratch space."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
