"""From raw documents to token ids: filter, deduplicate, mask, mix and encode a corpus.

``run`` applies the stages in order.  Each one's result is written as Parquet and read
again by the next, so a lost executor never sends the job back to an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.byte_pairs import encode_text
from panelkit.llm.mixing import mix_sources
from panelkit.llm.near_duplicates import near_duplicate_groups
from panelkit.llm.queries import TOXIC, corpus_table
from panelkit.llm.secret_scans import mask_secrets
from panelkit.llm.toxicity import toxicity, train_toxicity
from panelkit.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that a model trained on all labels doesn't score as toxic."""
    model = train_toxicity(docs, corpus_table(spark, root, "labels"))
    return docs.where(toxicity(F.col("text"), model) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group that shares four fifths of its five-word shingles.

    The first is the one with the smallest ``doc_id``, and one without an id comes last.
    Documents without words are in no group and stay.  Rows are told apart by a stored
    key of their own, so different texts stay where they repeat a ``doc_id``.
    """
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "pipeline-rows")
    groups = near_duplicate_groups(rows.select(F.col("__row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("__row"), "component_id")
    order = F.struct(F.isnull("doc_id"), "doc_id", "__row")
    first = (rows.select("__row", "doc_id").join(groups, "__row")
             .groupBy("component_id").agg(F.min(order).alias("first")).select("first.__row"))
    return rows.join(first, "__row", "left_semi").select(docs.columns)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with live-looking credentials masked and ``n_chars`` brought up to date."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with large sources thinned, small ones repeated, in random order."""
    return mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's token ids, packed as little-endian unsigned 32-bit integers."""
    return docs.select("doc_id", "source", encode_text(F.col("text")).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_live_secrets),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in the folder ``root``."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, root)
