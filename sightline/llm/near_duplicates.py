"""Groups of near-duplicate documents: b-bit MinHash finds candidates, whole shingle sets confirm them.

Documents with equal shingle sets are one node from the start, however many they are.  Nodes that share a
band of minima are candidates.  Within a band's bucket every node is first compared with one hub, not with
all others; only nodes that this leaves apart are compared with each other, by their packed signatures, and
what looks similar enough is confirmed like everything else.  So a bucket of n alike nodes costs about n
comparisons, and still no link between two groups is missed: a node left apart meets the other groups part
by part, never as pairs of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.arrays import NOT_SPACE, find_words, slices
from sightline.llm.frames import likely_in, settle, with_results, without
from sightline.llm.graph import components
from sightline.llm.signatures import Plan, describe, shingle_sets, similarity

#: Chance to miss two documents of similarity 0.8: (1 - 0.8 ** 6) ** 40, about 5 in a million.
BANDS, ROWS = 40, 6
#: Estimates below the threshold by more than this are not confirmed. That loses about 2 in a million links of similarity 0.8.
MARGIN = 0.15
#: Nodes of one bucket that a task compares at a time.
BLOCK = 4096


#: Nodes of one group whose sets a task holds at a time.
PART = 256


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of all their members."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _confirm(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those (``node``, ``hub``) pairs whose whole shingle sets are similar enough.

    Texts travel to their hub's task; a hub with many pairs is dealt to several tasks, each with its own copy.
    """
    counts = pairs.groupBy(F.col("hub").alias("_hub")).agg(F.ceil(F.count("*") / 256).alias("_parts"))
    pairs = pairs.join(counts, F.col("hub") == F.col("_hub")).select("hub", "node", F.pmod(F.xxhash64("node"), F.col("_parts")).alias("part"))
    asked = settle(pairs.select("hub", "part", F.col("node").alias("id")).unionAll(pairs.select("hub", "part", F.col("hub").alias("id")).distinct()), "pairs")
    texts = likely_in(texts, F.col("doc_id"), asked.select("id").distinct())
    dealt = asked.join(texts, F.col("id") == F.col("doc_id")).select("hub", "part", "id", "text", (F.col("id") != F.col("hub")).alias("is_node"))
    dealt = dealt.repartition("hub", "part").sortWithinPartitions("hub", "part", "is_node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            links = []
            for lo, hi in slices(batch.column("text")):
                rows = batch.slice(lo, hi - lo)
                sets = shingle_sets(find_words(rows.column("text"), NOT_SPACE), shingle)
                for hub, node, is_node, found in zip(rows.column("hub").to_pylist(), rows.column("id").to_pylist(), rows.column("is_node").to_pylist(), sets):
                    if not is_node:
                        own = found
                        continue
                    if _similar(own, found, percent):
                        links.append((node, hub))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(links, columns=["node", "hub"], dtype="int64"), preserve_index=False)

    return dealt.mapInArrow(compare, "node long, hub long")


def _apart(members: DataFrame, plan: Plan, least: float) -> DataFrame:
    """Nodes (``node``) and the parts (``group``, ``part``) of other groups in which a similar-looking node is.

    ``members`` are nodes by bucket ``key``, with their group, part and packed signature.  A bucket beyond
    :data:`BLOCK` nodes is cut into blocks, and each pair of blocks is a task's work.
    """
    mixed = members.groupBy("key").agg(F.count("*").alias("n"), F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo <> hi").select(F.col("key").alias("_key"), F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    rows = members.join(mixed, F.col("key") == F.col("_key")).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "group", "part", "packed")

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        packed, group, node = np.array(bucket.packed.tolist(), np.int64).view(np.uint64), bucket.group.to_numpy(), bucket.node.to_numpy()
        place = bucket[["group", "part"]].to_numpy()
        # The largest group is a side of its own: its nodes need no comparison among themselves.
        names, sizes = np.unique(group, return_counts=True)
        main, found = group == names[np.argmax(sizes)], [np.zeros((0, 3), np.int64)]
        for at in np.flatnonzero(~main):
            others = np.flatnonzero((group != group[at]) & (main | (node > node[at])))
            near = np.unique(place[others[similarity(packed[at], packed[others], plan.size) >= least]], axis=0)
            found.append(np.column_stack([np.full(len(near), node[at]), near]))
        return pd.DataFrame(np.concatenate(found), columns=["node", "group", "part"])

    return rows.groupBy("key", "i", "j").applyInPandas(compare, "node long, group long, part long").distinct()


def _confirm_parts(asked: DataFrame, nodes: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """A link from each asking node to the first node of the asked part that is similar enough, if any is.

    A part holds at most about :data:`PART` nodes; their sets are kept while the asking nodes pass by, so there
    is one row for a node and a part and none for a pair of nodes.
    """
    parts = asked.select("group", "part").distinct().select(F.col("group").alias("_group"), F.col("part").alias("_part"))
    held = nodes.join(parts, (F.col("group") == F.col("_group")) & (F.col("part") == F.col("_part")))
    wanted = settle(held.select("group", "part", F.col("node").alias("id"), F.lit(False).alias("asks")).unionAll(asked.select("group", "part", F.col("node").alias("id"), F.lit(True).alias("asks"))), "parts")
    texts = likely_in(texts, F.col("doc_id"), wanted.select("id").distinct())
    dealt = wanted.join(texts, F.col("id") == F.col("doc_id")).select("group", "part", "id", "text", "asks").distinct()
    dealt = dealt.repartition("group", "part").sortWithinPartitions("group", "part", "asks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sets = None, []
        for batch in batches:
            links = []
            for lo, hi in slices(batch.column("text")):
                rows = batch.slice(lo, hi - lo)
                found = shingle_sets(find_words(rows.column("text"), NOT_SPACE), shingle)
                for group, part, node, asks, own in zip(*[rows.column(c).to_pylist() for c in ("group", "part", "id", "asks")], found):
                    if (group, part) != now:
                        now, sets = (group, part), []
                    if not asks:
                        sets.append((node, own))
                    else:
                        links += [(node, other) for other, held in sets if _similar(own, held, percent)][:1]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(links, columns=["node", "hub"], dtype="int64"), preserve_index=False)

    return dealt.mapInArrow(compare, "node long, hub long")


def _keys(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``_key``, a number for each document: its ``doc_id``, or one made from its text.

    The latter goes to documents without ``doc_id``, and to those that share one with another text, except one of them.
    """
    own = F.lit((1 << 63) - 1) - F.pmod(F.xxhash64(text_col), F.lit(1 << 61))
    named = docs.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("_id"))
    shared = settle(named.agg(F.min(F.xxhash64(text_col)).alias("_least"), F.max(F.xxhash64(text_col)).alias("_last")).where("_least <> _last").select("_id", "_least"), "shared-ids")
    docs = docs.join(shared, F.col("doc_id").cast("long") == F.col("_id"), "left")
    other = F.col("doc_id").isNull() | (F.xxhash64(text_col) != F.coalesce("_least", F.xxhash64(text_col)))
    return docs.withColumn("_key", F.when(other, own).otherwise(F.col("doc_id").cast("long"))).drop("_id", "_least")


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, text_col: str = "text") -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every document.

    Words are runs between white space, A-Z read as a-z; a document is the set of its distinct runs of
    ``shingle`` words, or of its one shorter run.  Two documents are linked when they share at least ``percent``
    of all shingles of either; ``component_id`` is the smallest ``doc_id`` that links lead to and ``kept`` marks
    that document.  Null and wordless texts are linked with nothing.  Repeated rows
    share a group and are all kept or all not.  ``doc_id`` is an integer; a document without one, or with one that
    another text has too, goes by a large number made from its text, so that others of its group stay before it.  Columns of these names are replaced.
    """
    plan, least = Plan(shingle, BANDS, ROWS), percent / 100 - MARGIN
    docs = _keys(docs, text_col)
    texts = docs.select(F.col("_key").alias("doc_id"), F.col(text_col).alias("text"))
    found = with_results(texts, "text", "n_shingles long, set_id binary, bands array<long>, packed array<long>", lambda b: describe(b.column("text"), plan)).drop("text")
    found = settle(found, "signatures")
    sets = settle(found.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("packed").alias("packed")), "sets")

    keys = sets.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").select(F.col("key").alias("_key"), "hub")
    members = settle(keys.join(shared, F.col("key") == F.col("_key")).select("key", "node", "hub"), "buckets")
    links = settle(_confirm(members.where("node <> hub").select("node", "hub").distinct(), texts, shingle, percent), "links")
    groups = components(links)
    sizes = groups.groupBy(F.col("component").alias("_of")).agg(F.ceil(F.count("*") / PART).alias("_parts"))
    nodes = sets.join(groups, F.col("node") == F.col("id"), "left").select("node", F.coalesce("component", "node").alias("group"), "packed")
    nodes = nodes.join(sizes, F.col("group") == F.col("_of"), "left").select("node", "group", F.pmod(F.xxhash64("node"), F.coalesce("_parts", F.lit(1))).alias("part"), "packed")
    named = members.select("key", F.col("node").alias("_node")).join(nodes, F.col("node") == F.col("_node")).drop("_node")
    asked = settle(_apart(named, plan, least), "asked")
    links = links.unionAll(settle(_confirm_parts(asked, nodes.drop("packed"), texts, shingle, percent), "links"))
    groups = components(links).select(F.col("id").alias("_id"), "component")

    roots = sets.join(groups, F.col("node") == F.col("_id"), "left").select(F.col("set_id").alias("_set"), F.coalesce("component", "node").alias("component_id"))
    named = (found.select("doc_id", "n_shingles", "set_id").join(roots, F.col("set_id") == F.col("_set"), "left")
             .select(F.col("doc_id").alias("_doc"), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")).distinct())
    rest = without(docs, ["n_shingles", "component_id", "kept"])
    return rest.join(named, F.col("_key") == F.col("_doc")).withColumn("kept", F.col("_key") == F.col("component_id")).drop("_doc", "_key")
