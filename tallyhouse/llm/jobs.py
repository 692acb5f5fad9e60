"""Predefined jobs over a directory of corpus tables, each stored as ``<name>.parquet``.

- ``documents``: ``doc_id``, ``text``, ``source``.
- ``labels``: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1, for a subset of the documents.
- ``embeddings``: ``vec_id``, ``embedding``.
- ``pages``: ``page_id``, ``url``, ``html``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.naming import named_exprs
from tallyhouse.llm import bpe, neighbours, urls
from tallyhouse.llm.classifiers import TextModel, with_scores
from tallyhouse.llm.curriculum import WeightSchedule, plan_curriculum
from tallyhouse.llm.jaccard import jaccard_join
from tallyhouse.llm.quality import fit_quality
from tallyhouse.llm.top_k import exact_top_k
from tallyhouse.llm.toxicity import fit_toxicity
from tallyhouse.session import configure, create_local_dataframe

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7
VOCABULARY_FILE = "word_bpe_49k.json"
# Host, path and verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# Mean weights 5, 2 and 1: training starts mostly on the main sources and upweights the small ones later.
SOURCE_SCHEDULES = (
    WeightSchedule.ramp(6, 4),
    WeightSchedule.ramp(2, 2),
    WeightSchedule.ramp(0.5, 1.5),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the lowercase vocabulary with end-of-word markers from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def schedule_in_turn(number: int, name: str | None) -> WeightSchedule:
    """Assign `SOURCE_SCHEDULES` round-robin to the sources, ordered by name."""
    return SOURCE_SCHEDULES[number % len(SOURCE_SCHEDULES)]


def is_held_out() -> Column:
    """Return whether a document is in the holdout split, the third whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every twentieth vector, using learned partitions."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    ).matches


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every hundredth vector, quantized to integer units of 1/1024."""
    # A failed cast returns null, which excludes both non-finite components and those that overflow a long.
    quantize_sql = "transform(embedding, x -> if(try_cast(1024 * double(x) AS long) IS NULL, NULL, floor(1024 * double(x))))"
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", *named_exprs(embedding=quantize_sql)
    )
    return exact_top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning the token count and digests of the token ids and decoded text."""
    vocabulary = load_standard_vocabulary(tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    decoded = bpe.decode(bpe.encode(docs, vocabulary, packed=True), vocabulary)
    return decoded.select(
        "doc_id",
        *named_exprs(
            n_tokens="length(token_ids) div 4",
            ids_sha256="sha2(token_ids, 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count, using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on two thirds of the labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    return _predict(
        docs,
        fit_quality(docs, read_training_labels(spark, data_dir)),
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on two thirds of the labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    return _predict(
        docs,
        fit_toxicity(docs, read_training_labels(spark, data_dir)),
        TOXICITY_THRESHOLD,
    )


def _predict(docs: DataFrame, model: TextModel, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return with_scores(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page using `URL_RULES`, falling back to its host's fraction of toxic or low-quality pages.

    The last number in a page's path is its document id, which is the join key for the page's labels.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        urls.extract_path(F.col("url")), r"/(\d+)\D*$", 1
    ).try_cast("long")
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(*named_exprs(bad="bool_or(quality = 0 OR toxic = 1)"))
    )
    reputation = urls.fit_reputation(
        pages.withColumn("doc_id", doc_id).join(labels, "doc_id")
    )
    rules = create_local_dataframe(
        spark, URL_RULES, StructType.fromDDL("host string, path string, verdict string")
    )
    return urls.classify_urls(pages, reputation, rules).drop("url")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document usage for a `SOURCE_SCHEDULES` mix with the same word count as the corpus."""
    usage = plan_curriculum(
        read_table(spark, data_dir, "documents"), schedule_in_turn
    ).usage()
    return usage.selectExpr(
        "id AS doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "first_position",
    )
