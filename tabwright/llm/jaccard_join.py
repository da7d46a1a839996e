"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each set is sketched for its size band (see :mod:`tabwright.llm.parity_sketch`). By the
   pigeonhole principle, linked sets match on one of their rarest sketch segments, so the frequent
   segments produced by boilerplate are excluded from the join.
3. Sets that share a segment are grouped by its *anchor*, the first document that contains it. All
   segments shared by a cluster of near duplicates therefore yield one candidate group. Members with
   the same edit form additional groups, which are merged into the cluster's group.
4. Groups are partitioned into blocks. Each task compares a pair of blocks (a *tile*), first by
   Hamming distance and then exactly. It returns link counts and a spanning forest, never the pairs.
5. The connected components of the forests are the near-duplicate groups.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tabwright.functions.columns import column
from tabwright.llm import arrays, tasks
from tabwright.llm.components import connected_components, local_connected_components
from tabwright.llm.parity_sketch import Similarity, pairwise_intersection_sizes
from tabwright.llm.shared_segments import select_rarest_anchors
from tabwright.sources.tables import spread
from tabwright.sources.workspace import Stage, materialize, staging

_BANDS = ("own_band", "lower_band")
_BAND_TYPE = "struct<spare: long, keys: binary>"
_SKETCH_SCHEMA = f"size long, fingerprint binary, n_keys long, own_band {_BAND_TYPE}, lower_band {_BAND_TYPE}"
_SHINGLES_PER_BLOCK = 1 << 19


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``shingle_words`` words yields a single shingle. Null or blank texts have no links. Rows with
    the same integer key are treated as one document, using the text with the smallest hash, and
    rows with a null key are dropped. ``sets_per_block`` controls task size and does not affect the
    result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sets_per_block: int = 256

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be in (0, 1], and shingle_words at least 1"
            )

    def groups(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        count_links: bool = False,
    ) -> DataFrame:
        """Return one row per document with ``key``, n_shingles and component_id.

        component_id is the smallest key in the document's connected component. ``count_links`` adds
        n_links, the number of other documents it links to. Counting requires comparing every pair of
        distinct texts in a near-duplicate cluster. Otherwise, pairs already known to be connected
        are skipped.
        """
        texts = docs.select(
            column(key).cast("long").alias("id"),
            tasks.clean_text_column(text).alias("text"),
        )
        texts = spread(texts.dropna(), "id").withColumn("version", xxhash64("text"))
        with staging(docs.sparkSession, "jaccard-join") as stage:
            documents, members = self._candidates(texts, stage)
            shingle_sets = stage(self._sets(texts, members))
            if count_links:
                assignments = _assign_blocks(
                    members, _block("n_blocks"), expr("sequence(0, n_blocks - 1)")
                )
                matches = stage(self._compare(assignments, shingle_sets))
                components = connected_components(matches.select("id", "root"))
            else:
                components = self._connect(members, shingle_sets, stage)

            result = documents.join(
                components.toDF("first", "component"), "first", "left"
            ).select(
                "first",
                "id",
                col("size").alias("n_shingles"),
                coalesce("component", "first").alias("component_id"),
                "copies",
            )
            if count_links:
                link_counts = stage(
                    matches.groupBy("id").sum("n_links").toDF("first", "n_links")
                )
                n_links = expr("coalesce(n_links, 0) + copies - 1")
                result = result.join(link_counts, "first", "left").withColumn(
                    "n_links", n_links
                )
            return materialize(
                result.drop("first", "copies").withColumnRenamed("id", key), "similar"
            )

    def deduplicate(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the row of ``docs`` with the smallest key in each near-duplicate group.

        If several rows share that key, keep one whose text was used in the comparison.
        """
        representatives = self.groups(docs, key, text).where(
            column(key) == col("component_id")
        )
        rows = docs.select(
            column(key).cast("long").alias("component_id"),
            xxhash64(tasks.clean_text_column(text)).alias("version"),
            struct("*").alias("document"),
        )
        row_number = F.row_number().over(
            Window.partitionBy("component_id").orderBy("version")
        )
        # Spark drops lower-ranked rows of a duplicate key before the shuffle, and the join adds no shuffle.
        unique_rows = rows.withColumn("place", row_number).where("place = 1")
        return unique_rows.join(representatives, "component_id", "left_semi").select(
            "document.*"
        )

    @property
    def _similarity(self) -> Similarity:
        return Similarity(
            self.shingle_words, Fraction(self.threshold).limit_denominator(10**6)
        )

    def _candidates(
        self, texts: DataFrame, stage_output: Stage
    ) -> tuple[DataFrame, DataFrame]:
        """Return the documents with their representatives, and the members of each candidate group.

        Aggregates are staged before they are joined back, so adaptive query execution can split
        partitions skewed by a hot fingerprint or anchor.
        """
        with staging(texts.sparkSession, "sketches") as stage:
            compute_sketches = partial(
                _compute_packed_sketches, similarity=self._similarity
            )
            sketched = tasks.with_computed_columns(
                texts, "text", compute_sketches, _SKETCH_SCHEMA
            )
            row_id = monotonically_increasing_id()
            sketched = stage(sketched.drop("text").withColumn("row", row_id))
            documents = stage_output(_with_representatives(sketched, stage))
            representatives = documents.where("id = first").drop("first")
            members = stage(
                _select_anchors(sketched).join(representatives, ["id", "version"])
            )
            members = stage(_merge_overlapping_groups(members, stage))
            block_estimates = (
                count("*") / self.sets_per_block,
                F.sum("size") / _SHINGLES_PER_BLOCK,
            )
            groups = members.groupBy("anchor").agg(
                count("*").alias("n_members"),
                ceil(greatest(*block_estimates)).alias("n_blocks"),
            )
            return documents, stage_output(
                members.join(stage(groups.where("n_members > 1")), "anchor")
            )

    def _sets(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Return the shingles and anchors of each document that belongs to a candidate group."""
        similarity = self._similarity

        def compute_packed_shingles(batch: pa.Array) -> tasks.Columns:
            return {"shingles": arrays.to_binary(*similarity.shingles(batch))}

        doc_anchors = members.groupBy("id", "version").agg(
            collect_list("anchor").alias("anchors")
        )
        candidates = texts.join(doc_anchors, ["id", "version"]).dropDuplicates(
            ["id", "version"]
        )
        shingle_sets = tasks.with_computed_columns(
            candidates, "text", compute_packed_shingles, "shingles binary"
        )
        return shingle_sets.select("id", "anchors", "shingles")

    def _connect(
        self, members: DataFrame, shingle_sets: DataFrame, stage: Stage
    ) -> DataFrame:
        """Compute connected components, skipping pairs of sets already known to be connected.

        The first pass compares each block with its neighbours, which connects most of a
        near-duplicate cluster. The second pass compares only the members outside a group's largest
        component with all other members.
        """
        adjacent_blocks = expr(
            "sequence(greatest(block - 1, 0), least(block + 1, n_blocks - 1))"
        )
        matches = self._compare(
            _assign_blocks(members, _block("n_blocks"), adjacent_blocks), shingle_sets
        )
        components = connected_components(matches.select("id", "root")).toDF(
            "id", "root"
        )
        large_groups = members.where("n_blocks > 2")
        if large_groups.isEmpty():
            return components

        with_roots = large_groups.join(components, "id", "left").withColumn(
            "root", coalesce("root", "id")
        )
        largest_component = F.max(struct("count", "root")).alias("core")
        cores = stage(
            with_roots.groupBy("anchor", "root")
            .count()
            .groupBy("anchor")
            .agg(largest_component)
        )
        n_outer = expr("ceil(n_blocks * (n_members - core.count) / n_members)")
        unresolved = (
            with_roots.join(cores, "anchor")
            .withColumn("n_outer", n_outer)
            .where("n_outer > 0")
        )
        is_outer = expr("root <> core.root")
        block = when(is_outer, _block("n_outer")).otherwise(
            _block("n_blocks") + col("n_outer")
        )
        last_block = col("n_outer") - 1 + when(is_outer, col("n_blocks")).otherwise(0)
        matches = self._compare(
            _assign_blocks(unresolved, block, sequence(lit(0), last_block)),
            shingle_sets,
        )
        return connected_components(components.union(matches.select("id", "root")))

    def _compare(self, assignments: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        tiles = assignments.join(shingle_sets, "id").withColumn(
            "partner", explode("partners")
        )
        block_pair = {
            "low": least("block", "partner"),
            "high": greatest("block", "partner"),
        }
        return tasks.map_groups(
            tiles.withColumns(block_pair).drop("partner", "partners"),
            ["anchor", "low", "high"],
            partial(_compare_tile, similarity=self._similarity),
            "id long, root long, n_links long",
        )


def _compute_packed_sketches(texts: pa.Array, similarity: Similarity) -> tasks.Columns:
    """Compute sketches with each band's keys packed as binary. ``n_keys`` counts the keys in both."""
    sketches = dict(similarity.sketches(texts), n_keys=0)
    for band in _BANDS:
        spare, keys = sketches[band].flatten()
        keys, offsets = arrays.from_lists(keys)
        sketches[band] = arrays.to_structs(
            spare=spare, keys=arrays.to_binary(keys, offsets)
        )
        sketches["n_keys"] += np.diff(offsets)
    return sketches


def _with_representatives(sketched: DataFrame, stage: Stage) -> DataFrame:
    """Return each document with the smallest id (``first``) and count of documents sharing its set."""
    min_version = F.min(struct("version", "size", "fingerprint")).alias("chosen")
    documents = sketched.groupBy("id").agg(min_version).select("id", "chosen.*")
    by_fingerprint = documents.where("size > 0").groupBy("fingerprint")
    distinct_sets = by_fingerprint.agg(
        F.min("id").alias("first"), count("*").alias("copies")
    )
    return documents.join(
        stage(distinct_sets.where("copies > 1")), "fingerprint", "left"
    ).selectExpr(
        "id",
        "version",
        "size",
        "coalesce(first, id) AS first",
        "coalesce(copies, 1) AS copies",
    )


def _select_anchors(sketched: DataFrame) -> DataFrame:
    """Return the distinct anchors of each text across both of its bands."""
    ((n_keys,),) = sketched.agg(F.sum("n_keys")).collect()
    bands = sketched.select("*", posexplode(array(*_BANDS)))
    sketches = bands.selectExpr("2 * row + pos AS sketch", "id", "version", "col.*")
    return select_rarest_anchors(
        sketches.where("length(keys) > 0"), n_keys or 0
    ).distinct()


def _merge_overlapping_groups(members: DataFrame, stage: Stage) -> DataFrame:
    """Merge groups into larger groups that mostly contain them, preserving every candidate pair.

    A set's ``home`` is the largest group it belongs to. A group is merged into the home of most of
    its members if the remaining members add fewer pairs there than the group itself contains.
    """
    group_sizes = stage(
        members.groupBy("anchor").agg(count("*").alias("n")).where("n > 1")
    )
    largest_group = F.max(struct("n", "anchor")).over(Window.partitionBy("id"))
    with_targets = members.join(group_sizes, "anchor").withColumn("home", largest_group)
    merges = (
        with_targets.groupBy("anchor", "n", "home")
        .count()
        .where("(n - count) / n < n / home.n / 2")
    )
    merged = members.join(
        stage(merges.selectExpr("anchor", "home.anchor AS home")), "anchor", "left"
    )
    return (
        merged.withColumn("anchor", coalesce("home", "anchor")).drop("home").distinct()
    )


def _block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("anchor", "id"), col(n_blocks_col))


def _assign_blocks(
    members: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    """Assign each member its block and the blocks to compare it against."""
    assignments = members.withColumn("block", block).withColumn(
        "partners", partner_blocks
    )
    return assignments.select("anchor", "id", "copies", "block", "partners")


def _compare_tile(tile: pa.RecordBatch, similarity: Similarity) -> tasks.Columns:
    """Return the local component root and link count of each linked set in a pair of blocks."""
    ids, blocks, copies = (tile[name].to_numpy() for name in ("id", "block", "copies"))
    if tile["low"][0] == tile["high"][0]:
        candidates = ids[:, None] < ids
    else:
        candidates = blocks[:, None] < blocks
    # Two sets may share several anchors, so compare them only under the smallest.
    anchors, offsets = arrays.from_lists(tile["anchors"])
    is_smaller = anchors < tile["anchor"][0].as_py()
    if is_smaller.any():
        row_indices = arrays.offsets_to_row_indices(offsets)
        candidates &= (
            pairwise_intersection_sizes(
                anchors[is_smaller], row_indices[is_smaller], len(ids)
            )
            == 0
        )
    if not candidates.any():
        return {"id": [], "root": [], "n_links": []}

    links = similarity.links(
        *arrays.from_binary(tile["shingles"], np.uint64), candidates
    )
    n_links = (links | links.T) @ copies
    roots = local_connected_components(len(ids), *np.nonzero(links))
    is_linked = n_links > 0
    return {
        "id": ids[is_linked],
        "root": ids[roots[is_linked]],
        "n_links": n_links[is_linked],
    }
