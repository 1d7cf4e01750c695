"""Fingerprints of documents from their terms of middling frequency.

Terms that most documents share say little, and rare ones are often misspelt, so
only those within a band of inverse document frequency count.  A text's distinct
terms in the band are sorted and hashed, once all of them and once for each of
several random subsets of the lexicon.  A small edit leaves most subsets as they
were, and documents meet wherever one hash is equal.  The subsets range from half of
the lexicon to about one term, so that a large edit of a long text leaves some as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.session import materialize

#: Random subsets of each size.  The sizes are halves, quarters and so on, down to about one term.
SUBSETS = 3
#: Lexicon entries (12 bytes each) up to which every executor gets a copy.
BROADCAST_TERMS = 4_000_000

_BREAKS = r"[\s\p{Punct}]+"


def _terms(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), _BREAKS))


def build_lexicon(docs: DataFrame, least: float = 0.002, most: float = 0.1) -> DataFrame:
    """The terms that between ``least`` and ``most`` of all documents hold.

    As shares of the documents these are bounds on the inverse document frequency.
    Returns ``term``, a hash of the lower-case word, and ``holders``.  As each term
    needs its share of documents, there are at most ``1 / least`` times as many
    terms as a document has on average, however large the corpus is.
    """
    total = docs.count()
    holders = (docs.select(F.explode(_terms(F.col("text"))).alias("word")).where("word != ''")
               .select(F.xxhash64("word").alias("term")).groupBy("term").agg(F.count("*").alias("holders")))
    return materialize(holders.where(F.col("holders").between(least * total, most * total)), "fingerprints")


def fingerprints(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The fingerprint of every text.

    ``docs`` has ``text`` and any other columns that can be grouped by, which are
    returned with ``fingerprint`` in place of the text; a column of that name is
    replaced.  A fingerprint is one hash of all terms in the lexicon and one of those
    in each subset, in hexadecimal and joined by ``-``; an empty subset leaves its
    place empty.  A text without such terms, null and empty ones included, has only
    the hash of the text itself.  Rows that repeat another one in full are returned once.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("text", "fingerprint")]
    # each text also has the empty term, which keeps texts without any other
    words = F.array_union(_terms(F.col("text")), F.array(F.lit("")))
    rows = docs.select(*others, F.xxhash64(F.coalesce("text", F.lit(""))).alias("__text"), F.explode(words).alias("__word"))
    known = lexicon.select(F.col("term").alias("__term")).union(
        lexicon.sparkSession.range(1).select(F.xxhash64(F.lit(""))))
    terms = lexicon.count()
    if terms <= BROADCAST_TERMS:
        known = F.broadcast(known)
    rows = rows.withColumn("__term", F.xxhash64("__word")).join(known, "__term")
    code = F.when(F.col("__word") != "", F.hash("__term"))
    sets = rows.groupBy(*others, "__text").agg(F.sort_array(F.collect_set(code)).alias("__set"))

    def digest(codes: Column) -> Column:
        return F.when(F.size(codes) > 0, F.lpad(F.hex(F.xxhash64(codes)), 16, "0")).otherwise("")

    def subset(k: int) -> Column:
        share = 2 ** (1 + k // SUBSETS)
        return F.filter("__set", lambda code: F.pmod(F.hash(code, F.lit(k)), F.lit(share)) == 0)

    sizes = max(1, (terms - 1).bit_length())
    whole = F.when(F.size("__set") > 0, digest(F.col("__set"))).otherwise(F.lpad(F.hex("__text"), 16, "0"))
    return sets.select(*others, F.concat_ws(
        "-", whole, *[F.substring(digest(subset(k)), 1, 8) for k in range(SUBSETS * sizes)]).alias("fingerprint"))


def likeness(left: Column, right: Column) -> Column:
    """The share of equal hashes in two fingerprints, of the places that either one fills."""
    pairs = F.arrays_zip(F.split(left, "-").alias("a"), F.split(right, "-").alias("b"))
    filled = F.filter(pairs, lambda x: (x["a"] != "") | (x["b"] != ""))
    return F.size(F.filter(filled, lambda x: x["a"] == x["b"])) / F.size(filled)
