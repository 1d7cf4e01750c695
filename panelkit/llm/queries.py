"""The operations of this package over the corpus tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.archives import read_captures, write_archives
from panelkit.llm.byte_pairs import decode_ids, encode_text
from panelkit.llm.filter_audit import audit_filters
from panelkit.llm.licences import scan_licences
from panelkit.llm.mixing import mix_sources
from panelkit.llm.near_duplicates import near_duplicate_groups
from panelkit.llm.neighbours import nearest_neighbours
from panelkit.llm.packing import pack_documents
from panelkit.llm.secret_scans import scan_secrets
from panelkit.llm.toxicity import toxicity, train_toxicity
from panelkit.llm.whitening import whiten
from panelkit.session import materialize, work_dir
from panelkit.sources.tables import table_path

#: Notices that ``licence_notices`` counts one by one.
COUNTED_NOTICES = ("cc by", "general public license", "all rights reserved")


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table as it is stored."""
    return spark.read.parquet(table_path(root, name))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicate_groups(corpus_table(spark, root, "documents"), words=3, percent=85)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, for spot checks of an embedding model."""
    vectors = corpus_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents with large sources thinned and small ones repeated."""
    return mix_sources(corpus_table(spark, root, "documents"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Which licences each document names, and where its most usual notices stand."""
    found = scan_licences(corpus_table(spark, root, "documents"))
    counted = F.filter("notices", lambda x: x["phrase"].isin(*COUNTED_NOTICES))
    found = found.withColumn("counted", counted)
    return found.select(
        "doc_id", "n_words", F.size("counted").cast("bigint").alias("n_base"),
        F.array_min("counted.word").alias("first_word"), F.array_max("counted.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("counted.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it reads back from the web archives that it was written to."""
    pages = corpus_table(spark, root, "pages")
    folder = work_dir(spark, "archives")
    found = read_captures(pages, folder, write_archives(pages, folder))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


#: Kinds of credentials that ``document_secrets`` counts one by one.
COUNTED_KINDS = ("assign", "access", "hex")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The credentials in each document, with how many of them look live."""
    found = scan_secrets(corpus_table(spark, root, "documents"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counted = F.filter("spans", lambda x: x["kind"].isin(*COUNTED_KINDS))
    live = F.size(F.filter("spans", lambda x: x["live"])).cast("bigint")
    return found.select("doc_id", *map(count, COUNTED_KINDS), F.sha2(places(counted), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"), live.alias("n_live"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to.

    The ids are stored before they are decoded, as a training job would find them, so
    that no task holds the encoder's and the decoder's memory at once.
    """
    docs = corpus_table(spark, root, "documents")
    ids = materialize(docs.select("doc_id", encode_text(F.col("text")).alias("ids")), "encoding")
    found = ids.withColumn("text", decode_ids(F.col("ids")))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


#: Score from which on a document counts as toxic.
TOXIC = 0.7


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third of all, by a checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, from a model that never saw the held-out labels."""
    docs = corpus_table(spark, root, "documents")
    labels = corpus_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    model = train_toxicity(docs, labels)
    scored = docs.select("doc_id", toxicity(F.col("text"), model).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096, with checksums of the ids."""
    found = pack_documents(corpus_table(spark, root, "documents"))
    return found.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each source, for every order of applying them."""
    return audit_filters(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened components of every embedding, with the figures that certify them."""
    found = whiten(corpus_table(spark, root, "embeddings"))
    parts = F.arrays_zip("whitened", "explained")
    return (found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(parts))
            .select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained",
                    "identity_error"))
