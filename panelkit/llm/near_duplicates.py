"""Groups of documents whose word shingles overlap almost wholly.

The steps, each a Spark job over all documents:

1. One hash function turns a text into its set of shingle hashes.  The smallest
   ``SKETCH`` of them are the text's bottom-k sketch.  Texts with equal sets
   become one class, which takes part once however many copies it has.
2. Inverted lists of the retained hashes tell how many classes share each one.
   Two similar sketches share so many hashes that they must meet within the
   rarest few of either, so only those lists make candidates, and passages that
   many documents quote do not.
3. Pairs that meet in a list are candidates if the sketch of the union of both texts
   estimates them as similar.  Lists of more than ``SHORT`` classes, as large families of
   near copies make them, aren't paired out; their members are candidates of one another.
   Candidates form groups, in which the full sets confirm the links.  Large groups are
   compared in blocks: first all with a few pivots, then the members that no pivot
   reached with the rest.
4. Connected components of the confirmed links are the duplicate groups.  Only classes take
   part in that search; each copy then takes the group of its class.

A link of exactly the asked similarity is missed only if its sketches agree far
less than they should, at most once in 300,000 by the binomial distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.words import SPACED, WordHasher, mix, shingles
from panelkit.session import materialize

#: Shingle hashes that a sketch retains.
SKETCH = 64
#: Of so many pairs of exactly the asked similarity, one may be missed.
MISSED = 300_000
#: Members of a candidate group, or pairs of sketches, compared in one block.
BLOCK = 512
#: Longest inverted list whose members are paired with one another.
SHORT = 64
#: Bits of the filter for the texts to compare, 16 MB in all.
FILTER_BITS = 1 << 27


def _least(percent: int) -> int:
    """How many hashes two sketches share at least, but for one in ``MISSED`` pairs of that similarity."""
    share, below = percent / 100, 0.0
    for shared in range(SKETCH + 1):
        below += math.comb(SKETCH, shared) * share**shared * (1 - share)**(SKETCH - shared)
        if below * MISSED > 1:
            return shared
    return SKETCH


def _rarest(size: int, percent: int) -> int:
    """Among how many of its rarest retained hashes a set must meet any similar one."""
    if size * 100 <= SKETCH * percent:  # every similar set is retained whole as well
        return size - (size * percent + 99) // 100 + 1
    return min(size, SKETCH) - _least(percent) + 1


def _signatures(words: int, retained: int | None = None):
    """Puts the size, key and smallest hashes of each text's set in place of the text.

    All hashes are returned if ``retained`` is None.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACED)
        for batch in batches:
            rest = batch.select([name for name in batch.schema.names if name != "text"])
            sizes, first, second, hashes = [], [], [], []
            for chunk in hasher.chunks(batch.column("text")):
                for text in chunk.texts():
                    whole = shingles(text, words)
                    sizes.append(len(whole))
                    first.append(int(whole.sum(dtype=np.uint64).view(np.int64)))
                    second.append(int(mix(whole).sum(dtype=np.uint64).view(np.int64)))
                    hashes.append(whole[:retained].view(np.int64))
            ends = np.cumsum([0, *map(len, hashes)]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.int64), *hashes])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                names=[*rest.schema.names, "n_shingles", "key_a", "key_b", "hashes"])
    return run


def _estimates(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The similarity of one set to many, from the smallest hashes of each union.

    The rows of ``others`` are sketches, filled up with the largest value.
    """
    both = np.sort(np.concatenate([np.broadcast_to(sketch, others.shape), others], axis=1), axis=1)
    real = both[:, 1:] != np.uint64(2**64 - 1)
    again = (both[:, 1:] == both[:, :-1]) & real
    distinct = 1 + np.cumsum(~again & real, axis=1)
    kept = np.minimum(distinct[:, -1], SKETCH)
    return (again & (distinct <= SKETCH)).sum(axis=1) / kept


def _sketches(hashes: pa.ListArray) -> np.ndarray:
    """The retained hashes of each row, filled up with the largest value."""
    sizes = pc.list_value_length(hashes).to_numpy(zero_copy_only=False)
    found = np.full((len(hashes), SKETCH), 2**64 - 1, dtype=np.uint64)
    found[np.arange(SKETCH) < sizes[:, None]] = hashes.flatten().to_numpy().view(np.uint64)
    return found


def _similar_sketches(percent: int):
    """Keeps the pairs ``a, b`` whose sketches ``one, other`` agree as those of similar sets do."""
    least = _least(percent) / SKETCH

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), BLOCK):
                batch = whole.slice(start, BLOCK)
                near = _estimates(_sketches(batch.column("one")), _sketches(batch.column("other"))) >= least
                yield batch.select(["a", "b"]).filter(pa.array(near))
    return run


def _listed_pairs(lists: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of the inverted lists, enough to connect all similar classes that meet in one."""
    heads = lists.groupBy("value").agg(F.min("id").alias("head"), F.count("*").alias("size")).where("size > 1")
    lists = lists.join(heads, "value")
    long = lists.where(F.col("size") > SHORT).select(F.col("id").alias("a"), F.col("head").alias("b"))
    short = lists.where(F.col("size") <= SHORT).groupBy("value").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    pairs = (short.select("ids", F.posexplode("ids").alias("place", "a"))
             .select("a", F.explode(F.slice("ids", F.col("place") + 2, F.lit(SHORT))).alias("b")).distinct())
    sketches = classes.select("id", "hashes")
    pairs = (pairs.join(sketches.select(F.col("id").alias("a"), F.col("hashes").alias("one")), "a")
             .join(sketches.select(F.col("id").alias("b"), F.col("hashes").alias("other")), "b"))
    return pairs.select("a", "b", "one", "other").mapInArrow(_similar_sketches(percent), "a bigint, b bigint").union(long)


def _compare(percent: int):
    """Links the members of one tile: each one marked ``pivot`` is held against all."""
    least = _least(percent) / SKETCH

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        labels = table.column("label").to_numpy().copy()
        pivots = np.flatnonzero(table.column("pivot").to_numpy(zero_copy_only=False))
        sets = [part.values.to_numpy()[start:end].view(np.uint64) for part in table.column("hashes").chunks
                for start, end in pairwise(part.offsets.to_pylist())]
        sizes = np.array([len(x) for x in sets])
        sketches = np.full((len(sets), SKETCH), 2**64 - 1, dtype=np.uint64)
        for row, values in zip(sketches, sets):
            row[:len(values)] = values[:SKETCH]
        links = []
        for i in pivots:
            low, high = np.minimum(sizes, sizes[i]), np.maximum(sizes, sizes[i])
            near = np.flatnonzero((labels != labels[i]) & (100 * low >= percent * high))
            if not len(near):
                continue
            near = near[_estimates(sketches[i], sketches[near]) >= least]
            if not len(near):
                continue
            flat = np.concatenate([sets[j] for j in near])
            at = np.minimum(np.searchsorted(sets[i], flat), sizes[i] - 1)
            starts = np.concatenate(([0], np.cumsum(sizes[near])[:-1]))
            shared = np.add.reduceat((sets[i][at] == flat).astype(np.int64), starts)
            for j in near[100 * shared >= percent * (sizes[i] + sizes[near] - shared)]:
                if labels[j] != labels[i]:
                    links.append((ids[i], ids[j]))
                    labels[labels == labels[j]] = labels[i]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _tiles(pivots: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between pivots and members of their group, a strip by a block at a time."""
    columns = ["group", "strip", "block", "id", "label", "hashes"]
    rows = (pivots.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(*columns, F.lit(True).alias("pivot"))
            .union(members.withColumn("strip", F.explode(F.sequence(F.lit(0), F.col("strips") - 1)))
                   .select(*columns, F.lit(False).alias("pivot"))))
    return rows.groupBy("group", "strip", "block").applyInArrow(_compare(percent), "a bigint, b bigint")


def _candidate_groups(classes: DataFrame, percent: int) -> DataFrame:
    """Classes that may have a similar one, with the ``group`` of those they might meet."""
    retained = classes.select("id", "n_shingles", F.explode("hashes").alias("value"))
    common = retained.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    sizes = F.array(*[F.lit(_rarest(n, percent)) for n in range(SKETCH + 1)])
    allowed = F.element_at(sizes, F.least("n_shingles", F.lit(SKETCH)).cast("int") + 1)
    shared = (retained.join(common, "value").groupBy("id", "n_shingles")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("shared")))
    # the hashes that no other class holds are the rarest and come first
    alone = F.least("n_shingles", F.lit(SKETCH)) - F.size("shared")
    lists = (shared.withColumn("left", (allowed - alone).cast("int")).where("left > 0")
             .select("id", F.explode(F.slice("shared", F.lit(1), F.col("left"))).alias("at"))
             .select("id", F.col("at.value").alias("value")))
    groups = connected_components(_listed_pairs(materialize(lists, "near-duplicates"), classes, percent))
    return groups.select(F.col("node").alias("id"), F.col("component").alias("group"))


def _confirmed_links(members: DataFrame, percent: int) -> DataFrame:
    """Enough links to connect all similar members of each group.

    Most groups fit one block, in which every member is a pivot.  In a larger group
    one block of pivots is held against all members.  Then those that did not
    join the group's largest component are held against all members, too.
    """
    members = members.withColumns({"label": F.col("id"), "strip": F.lit(0), "strips": F.lit(1)})
    links = materialize(_tiles(members.where("block = 0"), members.where("block > 0"), percent), "near-duplicates")
    large = members.where("blocks > 1").drop("label", "strip", "strips")
    if large.isEmpty():
        return links
    found = connected_components(links).withColumnsRenamed({"node": "id", "component": "label"})
    large = large.join(found, "id", "left").withColumn("label", F.coalesce("label", "id"))
    sizes = large.groupBy("group", "label").agg(F.count("*").alias("size"))
    main = sizes.groupBy("group").agg(
        F.max_by("label", F.struct("size", "label")).alias("main"),
        F.ceil((F.sum("size") - F.max("size")) / BLOCK).cast("int").alias("strips"))
    large = materialize(large.join(main.where("strips > 0"), "group"), "near-duplicates")
    rest = large.where("label != main").withColumn("strip", F.pmod(F.xxhash64("id", F.lit(1)), "strips").cast("int"))
    return links.union(_tiles(rest, large, percent))


def _only_marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most rows whose ``doc_id`` is not in ``ids``, found without a shuffle.

    A bitmap of fixed size holds a bit for the hash of each id.  It lets all of ``ids``
    through and, while these are fewer than its bits, little else.  So a join that
    follows shuffles few texts, and none is lost however many ids there are.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    byte, bit = F.floor(place / 8).cast("int"), (place % 8).cast("int")
    page, within = F.floor(byte / 4096).cast("int"), (byte % 4096).cast("int")
    marks = (ids.select(page.alias("page"), F.bitmap_bit_position(place + 1).alias("bit"))
             .groupBy("page").agg(F.bitmap_construct_agg("bit").alias("marks")))
    held = F.conv(F.hex(F.substring("marks", within + 1, F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn("page", page).join(F.broadcast(marks), "page")
            .where(held.bitwiseAND(F.pow(F.lit(2), bit).cast("int")) != 0)
            .select("doc_id", "text"))


def _repeated_ids(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the classes that hold texts of the same ``doc_id``."""
    key = ["n_shingles", "key_a", "key_b"]
    repeated = rows.groupBy("doc_id").agg(F.count("*").alias("texts")).where("texts > 1").select("doc_id")
    held = rows.select("doc_id", *key).join(repeated, "doc_id").join(classes.select("id", *key), key)
    held = held.select("doc_id", F.col("id").alias("a")).distinct()
    return held.join(held.groupBy("doc_id").agg(F.min("a").alias("b")), "doc_id").select("a", "b").where("a != b")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The duplicate group of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ASCII letters
    count in lower case, and words are what ASCII white space separates.  A
    document's set holds its distinct runs of ``words`` words, or the whole text as
    one run if it has fewer.  Two documents are linked if their sets share at least
    ``percent`` percent of their union.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest ``doc_id`` reachable over links) and ``kept`` (whether the document is
    that one), one row for each row of ``docs``.  A text that is null, empty or
    without words has no shingles and is linked with nothing.  Rows that repeat a
    ``doc_id`` are one document with several texts.  A null ``doc_id`` keeps its
    row, with a null ``component_id``, and is never kept.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "n_shingles bigint, key_a bigint, key_b bigint, hashes array<bigint>"
    key = ["n_shingles", "key_a", "key_b"]
    found = materialize(docs.mapInArrow(_signatures(words, SKETCH), f"doc_id bigint, {schema}"), "near-duplicates")
    usable = found.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(
        usable.groupBy(*key).agg(F.min("doc_id").alias("id"), F.first("hashes").alias("hashes")),
        "near-duplicates")

    groups = _candidate_groups(classes, percent)
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    groups = groups.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    groups = materialize(groups, "near-duplicates")
    marked = _only_marked(docs, groups.select(F.col("id").alias("doc_id")))
    # an inner join: Spark would move a semi join ahead of the filter and shuffle every text
    sets = marked.join(groups, F.col("doc_id") == F.col("id")).select("id", "group", "blocks", "block", "text")
    sets = sets.mapInArrow(_signatures(words), f"id bigint, group bigint, blocks int, block int, {schema}")
    members = materialize(sets.groupBy("id", "group", "blocks", "block", *key).agg(
        F.first("hashes").alias("hashes")), "near-duplicates")

    links = _confirmed_links(members, percent).union(_repeated_ids(usable, classes))
    found_groups = connected_components(links)
    classes = classes.join(found_groups, F.col("id") == F.col("node"), "left").select(
        *key, F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (found.select("doc_id", *key).join(classes, key, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")))
