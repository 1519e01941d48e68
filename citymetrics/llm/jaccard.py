"""Exact similarity self-join of documents on the Jaccard index of their word shingles.

1. Compute blocking keys so that any two similar texts share at least one (see `shingles`). Only
   these keys are shuffled for the full corpus, and identical texts are deduplicated.
2. A key's *anchor* is the minimum hash of the texts with that key. Texts whose keys have the same
   anchor form a *neighbourhood*, so texts that share many keys are compared only a few times.
3. Split neighbourhoods into bounded chunks. A *tile* is one chunk or a pair of chunks, and
   signature trees find the similar pairs, or links, within it (see `signature_trees`).

Grouping needs far fewer tiles than listing every link. The first pass joins each chunk only to
itself and to a sample of the previous chunk, which connects a large cluster of near-duplicates at
linear cost. The second pass joins the texts outside a neighbourhood's largest group to all of its
chunks, so no link that could change a group is missed.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from citymetrics.llm.batches import map_column, utf8
from citymetrics.llm.joins import match_documents, store, text_key
from citymetrics.llm.shingles import Similarity, shingle_rarity
from citymetrics.llm.signature_trees import Tile
from citymetrics.operators.components import connected_components
from citymetrics.operators.spreading import attach

CHUNK_TEXTS = 1024

_SHINGLES_PER_TEXT = 256
_FIRST_PASS_DIVISOR = 8
_REPRESENTATIVE_DIVISOR = 4
_PROFILE_TYPE = pa.struct([("n_shingles", pa.int64()), ("keys", pa.list_(pa.int64()))])


def _make_tile_linker(
    similarity: Similarity, spanning: bool
) -> Callable[[pa.Table], pa.Table]:
    def find_links(table: pa.Table) -> pa.Table:
        tile = Tile(
            [similarity.shingles(text.as_py()) for text in table["text"]], similarity
        )
        chunks = table["chunk"].to_numpy()
        trees = [
            tile.tree(np.flatnonzero(chunks == chunk)) for chunk in set(chunks.tolist())
        ]
        links = list(tile.links(trees[0], trees[-1], spanning))
        a, b, overlap = np.array(links, np.int64).reshape(-1, 3).T
        return pa.table(
            {
                "a": table["text_key"].take(a),
                "b": table["text_key"].take(b),
                "jaccard": overlap / (tile.sizes[a] + tile.sizes[b] - overlap),
            }
        )

    return find_links


def _chunk_count(chunk_texts: int, condition: Column | bool = True) -> Column:
    """Count the chunks needed for the texts that match ``condition``.

    A long text is weighted as several texts, capped at a quarter of a chunk.
    """
    weight = greatest(col("n_shingles") / _SHINGLES_PER_TEXT, lit(1))
    weight = least(weight, lit(max(chunk_texts / 4, 1)))
    return ceil(F.sum(when(lit(condition), weight).otherwise(0)) / chunk_texts)


class JaccardJoin:
    """Find similar texts in ``docs``, which must have ``doc_id`` and ``text`` columns.

    Other columns are ignored. A text that is null or has no words matches nothing, not even its
    exact duplicates. Each row is compared on its own text: duplicate or null IDs do not link rows.
    The threshold is inclusive. Shingles are compared by 64-bit hashes. A task holds about two
    chunks of ``chunk_texts`` texts at a time, or fewer texts if they are long.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        chunk_texts: int = CHUNK_TEXTS,
    ):
        self._similarity = similarity
        self._chunk_texts = chunk_texts
        keyed = docs.select("doc_id", "text", text_key("text").alias("text_key"))
        keyed = keyed.withColumns(
            {"text": utf8("text"), "holder": xxhash64("text_key")}
        )
        self._profiles = self._profile(keyed, shingle_rarity(docs, similarity))

        # `holder` is a compact hash of the text key. Collisions only make texts share neighbourhoods.
        postings = self._profiles.select("holder", explode("keys").alias("key"))
        anchors = store(
            postings.groupBy("key")
            .agg(F.min("holder").alias("anchor"), F.max("holder").alias("last"))
            .filter("anchor != last")
            .select("key", "anchor"),
            "anchors",
        ).rows
        text_lookup = self._profiles.select(
            "holder", "text_key", "n_shingles"
        ).distinct()
        # Near-duplicates share hundreds of keys, so `anchors` quickly gets too large to broadcast.
        members = postings.join(anchors, "key").select("anchor", "holder").distinct()
        self._seats = store(
            members.join(text_lookup, "holder").drop("holder"), "neighbourhoods"
        )
        candidates = keyed.join(self._seats.join_side, "text_key", "left_semi")
        self._texts = store(
            candidates.select("text_key", "text").distinct(), "candidates"
        ).rows

    def _profile(self, keyed: DataFrame, rarity: np.ndarray) -> DataFrame:
        similarity = self._similarity
        rarity_bc = keyed.sparkSession.sparkContext.broadcast(rarity)

        def profile_text(text: bytes) -> tuple[int, np.ndarray]:
            shingles = similarity.shingles(text)
            return len(shingles), similarity.blocking_keys(shingles, rarity_bc.value)

        df = keyed.withColumn(
            "set", map_column(col("text"), _PROFILE_TYPE, lambda: profile_text)
        )
        return store(
            df.select("doc_id", "text_key", "holder", "set.*"), "profiles"
        ).rows

    def _compare(self, tile_members: DataFrame, spanning: bool) -> DataFrame:
        """Find the links within each tile, keyed by ``anchor``, ``first`` and ``second``."""
        return (
            tile_members.select("anchor", "first", "second", "chunk", "text_key")
            .join(self._texts, "text_key")
            .groupBy("anchor", "first", "second")
            .applyInArrow(
                _make_tile_linker(self._similarity, spanning),
                "a string, b string, jaccard double",
            )
        )

    def _in_all_tiles(self, members: DataFrame) -> DataFrame:
        """Pair the chunks of each neighbourhood, skipping pairs with only ``settled`` texts."""
        chunk_count = partial(_chunk_count, self._chunk_texts)
        counts = members.groupBy("anchor").agg(
            chunk_count(~col("settled")).alias("open_chunks"),
            chunk_count(col("settled")).alias("settled_chunks"),
        )
        chunk_sql = """if(settled, open_chunks + pmod(hash(text_key), settled_chunks),
            pmod(hash(text_key), open_chunks))"""
        paired_chunks_sql = (
            "sequence(0, open_chunks + if(settled, 0, settled_chunks) - 1)"
        )
        return (
            attach(members, counts.filter("open_chunks > 0"), ["anchor"])
            .selectExpr(
                "anchor",
                "text_key",
                f"{chunk_sql} AS chunk",
                f"explode({paired_chunks_sql}) AS other",
            )
            .selectExpr(
                "*", "least(chunk, other) AS first", "greatest(chunk, other) AS second"
            )
        )

    def _text_groups(self) -> DataFrame:
        """Map each linked ``text_key`` to its ``group``, the minimum key in its component."""

        def find_groups(links: DataFrame) -> DataFrame:
            return connected_components(links).toDF("text_key", "group")

        first_pass_chunks = _chunk_count(
            max(self._chunk_texts // _FIRST_PASS_DIVISOR, 2)
        )
        counts = self._seats.rows.groupBy("anchor").agg(
            first_pass_chunks.alias("chunks")
        )
        members = attach(self._seats.rows, counts, ["anchor"])
        max_step_sql = f"if(chunks > 1 AND pmod(xxhash64(text_key), {_REPRESENTATIVE_DIVISOR}) = 0, 1, 0)"
        first_pass_tiles = (
            members.selectExpr("*", f"explode(sequence(0L, {max_step_sql})) AS step")
            .withColumn("chunk", expr("pmod(hash(text_key) + step, chunks)"))
            .selectExpr("*", "chunk AS first", "chunk AS second")
        )
        groups = find_groups(self._compare(first_pass_tiles, spanning=True))

        multi_chunk_members = store(
            members.filter("chunks > 1")
            .join(groups, "text_key", "left")
            .selectExpr(
                "anchor", "text_key", "n_shingles", "coalesce(group, text_key) AS group"
            ),
            "crowded-neighbourhoods",
        )
        if not multi_chunk_members.count:
            return groups
        largest_groups = (
            multi_chunk_members.rows.groupBy("anchor", "group")
            .count()
            .groupBy("anchor")
            .agg(F.max(struct("count", "group"))["group"].alias("largest"))
        )
        flagged = attach(
            multi_chunk_members.rows, largest_groups, ["anchor"]
        ).selectExpr("*", "group = largest AS settled")
        extra_links = store(
            self._compare(self._in_all_tiles(flagged), spanning=True), "further-links"
        )
        if not extra_links.count:
            return groups
        return find_groups(
            groups.toDF("a", "b").unionByName(extra_links.rows.select("a", "b"))
        )

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``text_key``, ``n_shingles`` and canonical document.

        The canonical document is the row with the lowest ID in the connected component, possibly
        the row itself. ``component_id`` is its ID and ``leader_key`` its text key. Null IDs sort
        last, and ties are broken by text key.
        """
        members = (
            self._profiles.select("doc_id", "text_key", "n_shingles")
            .join(self._text_groups(), "text_key", "left")
            .withColumn("group", coalesce("group", "text_key"))
            .withColumn(
                "own", struct(isnull("doc_id").alias("last"), "doc_id", "text_key")
            )
        )
        canonical_docs = members.groupBy("group").agg(F.min("own").alias("leader"))
        canonical = expr("if(n_shingles > 0, leader, own)")
        return attach(members, canonical_docs, ["group"]).select(
            "doc_id",
            "text_key",
            "n_shingles",
            canonical["doc_id"].alias("component_id"),
            canonical["text_key"].alias("leader_key"),
        )

    def _representatives(self) -> DataFrame:
        non_empty = self._profiles.filter("n_shingles > 0")
        return non_empty.groupBy("text_key").agg(
            F.min("doc_id").alias("representative_id")
        )

    def copies(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative_id``, the lowest ID with the same text."""
        doc_keys = self._profiles.select("doc_id", "text_key")
        return attach(doc_keys, self._representatives(), ["text_key"], "left").select(
            "doc_id", coalesce("representative_id", "doc_id").alias("representative_id")
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` once per similar pair of distinct texts.

        The IDs are representatives; use `copies` to expand them to all exact duplicates. The pair
        count is quadratic in the size of a near-duplicate cluster, so prefer `groups` when group
        membership is enough.
        """
        tile_members = self._in_all_tiles(
            self._seats.rows.withColumn("settled", lit(False))
        )
        links = self._compare(tile_members, spanning=False)
        return (
            links.selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "jaccard")
            .distinct()
            .join(self._representatives().toDF("a", "one"), "a")
            .join(self._representatives().toDF("b", "other"), "b")
            .selectExpr(
                "least(one, other) AS left_id",
                "greatest(one, other) AS right_id",
                "jaccard",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the canonical document of each `JaccardJoin` group, leaving the columns unchanged.

    Canonical rows with the same ID and text are deduplicated. All rows without words are kept.
    """
    duplicates = store(
        JaccardJoin(docs, similarity)
        .groups()
        .filter("n_shingles > 0")
        .withColumn("leads", expr("doc_id <=> component_id AND text_key = leader_key"))
        .groupBy("doc_id", "text_key", "leads")
        .count()
        .filter("NOT leads OR count > 1"),
        "duplicates",
    )
    unique_docs = match_documents(docs, duplicates.join_side, "left_anti")
    if duplicates.rows.filter("leads").isEmpty():
        return unique_docs
    canonical_duplicates = match_documents(
        docs, duplicates.join_side.filter("leads"), "left_semi"
    )
    return unique_docs.union(canonical_duplicates.dropDuplicates(["doc_id", "text"]))
