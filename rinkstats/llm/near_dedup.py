"""Near-duplicate document detection using MinHash LSH with sequential Bayesian verification.

Identical texts are first deduplicated into one *node*. Nodes that share an LSH bucket are
candidates, but candidate pairs are never shuffled. Instead, all buckets with the same minimum node
id are sent to one task as a *group*. The task prunes candidates using batches of signatures,
verifies the rest on their full shingle sets, skips pairs that are already connected, and returns
only the connected sets.

A group too large for one task is first split into blocks, which takes linear time and resolves
dense clusters of near-duplicates. In buckets that still span several components after that, every
node outside the largest component is compared with all the others, tile by tile, so that no
candidate is missed.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    isnull,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from rinkstats.llm.arrays import lists
from rinkstats.llm.batches import (
    Batches,
    columns,
    slices,
    rebatch_by_key,
    with_arrow_columns,
)
from rinkstats.llm.documents import pack_doc_columns, text_digest, unpack_doc_columns
from rinkstats.llm.minhash import MinHashConfig, Shingles
from rinkstats.llm.tiles import TILE_KEY, assign_tiles
from rinkstats.llm.workspace import workspace
from rinkstats.operators.graph import connected_components
from rinkstats.operators.joins import broadcast_if_small, lookup_join, never_broadcast
from rinkstats.session import stage

BLOCK_BYTES = 4 << 20
# Per-node overhead on top of the text, roughly the signature size. Caps the nodes per block.
_NODE_BYTES = 2048


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. ``component_id`` is the
    minimum id in the row's connected component, and the row with that id is kept. ``block_bytes``
    is the amount of text a task compares at once and only affects the execution plan.

    A text that is null or has no words has no shingles and no links. Each row is evaluated on its
    own text, so duplicate rows get the same result. A row with a null id is linked like any other,
    but is kept only if every id in its component is null. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as persist_result:
        return persist_result(
            _with_representatives(docs, minhash, block_bytes).selectExpr(
                "identity.doc_id",
                "n_shingles",
                "leader.doc_id AS component_id",
                "identity.doc_id <=> leader.doc_id AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    A row with the minimum id is kept. Duplicate rows are reduced to one, even if the text is empty.
    """
    with workspace(docs.sparkSession) as persist_result:
        duplicates = persist_result(
            _with_representatives(docs, minhash, BLOCK_BYTES)
            .groupBy("identity", expr("identity = leader AS leads"))
            .count()
            .filter("count > 1 OR NOT leads")
        )
    rows = docs.select(_row_identity(), "text", pack_doc_columns(docs))
    n_duplicates = duplicates.count()
    unaffected = rows.join(
        broadcast_if_small(duplicates, n_duplicates), "identity", "left_anti"
    )
    repeated = rows.join(
        broadcast_if_small(duplicates.filter("leads"), n_duplicates),
        "identity",
        "left_semi",
    )
    return unaffected.union(repeated.dropDuplicates(["identity"])).select(
        unpack_doc_columns(docs)
    )


def _row_identity() -> Column:
    """Build a key that is equal for duplicate rows and sorts a component's representative first."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", text_digest()).alias(
        "identity"
    )


def _with_representatives(
    docs: DataFrame, minhash: MinHashConfig, block_bytes: int
) -> DataFrame:
    """Return each row's ``identity``, ``n_shingles`` and representative's identity (``leader``)."""

    def compute_buckets(texts: pa.Array) -> tuple:
        shingles = Shingles(texts, minhash.shingle_words)
        offsets = minhash.bands * np.arange(len(texts) + 1)
        return shingles.set_sizes(), lists(minhash.buckets(shingles).ravel(), offsets)

    texts = docs.select(
        _row_identity(), "text", (octet_length("text") + _NODE_BYTES).alias("weight")
    )
    bucketed = with_arrow_columns(
        texts, ["text"], compute_buckets, "n_shingles bigint, buckets array<bigint>"
    )
    rows = stage(bucketed.drop("text")).withColumn("digest", col("identity.digest"))
    nodes = stage(
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(*[F.min(name).alias(name) for name in ("identity", "weight", "buckets")])
        .withColumn("node", monotonically_increasing_id())
    )
    linked_nodes = _find_duplicate_components(docs, nodes, minhash, block_bytes).join(
        nodes, "node"
    )
    leaders = linked_nodes.groupBy("component").agg(F.min("identity").alias("leader"))
    node_leaders = lookup_join(
        linked_nodes.select("component", "digest"), leaders, ["component"]
    )
    leader_by_digest = nodes.join(node_leaders, "digest", "left").selectExpr(
        "digest", "nvl(leader, identity) leader"
    )
    return lookup_join(rows, leader_by_digest, ["digest"]).selectExpr(
        "identity", "n_shingles", "nvl(leader, identity) AS leader"
    )


def _find_duplicate_components(
    docs: DataFrame, nodes: DataFrame, minhash: MinHashConfig, block_bytes: int
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near-duplicate."""
    bucket_entries = nodes.selectExpr("explode(buckets) AS bucket", "node", "weight")
    shared_buckets = bucket_entries.groupBy("bucket").agg(
        F.min("node").alias("group"), count("*").alias("n")
    )
    shared_buckets = stage(shared_buckets.filter("n > 1").drop("n"))
    candidates = stage(
        bucket_entries.join(
            broadcast_if_small(shared_buckets, shared_buckets.count()), "bucket"
        )
    )
    members = stage(candidates.drop("bucket").distinct())

    candidate_nodes = nodes.join(members, "node", "left_semi").select("digest", "node")
    texts = docs.select(text_digest(), "text")
    texts = texts.join(broadcast_if_small(candidate_nodes, members.count()), "digest")
    texts = stage(texts.drop("digest").dropDuplicates(["node"]))

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        tile_texts = tiles.select(*TILE_KEY, "node", "label").join(
            never_broadcast(texts), "node"
        )
        partitioned = tile_texts.repartition(*TILE_KEY).sortWithinPartitions(
            *TILE_KEY, "node"
        )
        return stage(
            partitioned.mapInArrow(
                partial(_link_similar_docs, minhash=minhash), "members array<bigint>"
            )
        )

    block_counts = members.groupBy("group").agg(
        ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    connected_sets = verify_tiles(
        _build_diagonal_tiles(lookup_join(members, block_counts, ["group"]))
    )
    components = stage(connected_components(connected_sets))

    split_groups = stage(block_counts.filter("blocks > 1").select("group"))
    if n_split_groups := split_groups.count():
        split_candidates = candidates.join(
            broadcast_if_small(split_groups, n_split_groups), "group"
        ).drop("group")
        missed_sets = verify_tiles(
            assign_tiles(
                stage(_find_unresolved_candidates(split_candidates, components)),
                block_bytes,
            )
        )
        if not missed_sets.isEmpty():
            known_sets = components.selectExpr("array(node, component) AS members")
            return stage(connected_components(known_sets.union(missed_sets)))
    return components


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the group's minimum node to each to connect them."""
    block_expr = "array(pmod(xxhash64(group, node), blocks))"
    return members.selectExpr(
        "*", f"explode(if(node = group, sequence(0, blocks - 1), {block_expr})) AS low"
    ).selectExpr("*", "low AS high", "node AS label")


def _find_unresolved_candidates(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return members of multi-component buckets, grouped by the bucket's largest component."""
    labelled = candidates.join(components, "node", "left").selectExpr(
        "bucket",
        "node",
        "weight",
        "nvl(component, node) AS label",
        "nvl(size, 1) AS size",
    )
    bucket_summary = labelled.groupBy("bucket").agg(
        expr("max(struct(size, label)).label AS group"),
        expr("min(label) != max(label) AS mixed"),
    )
    members = lookup_join(labelled, bucket_summary.filter("mixed"), ["bucket"], "inner")
    members = members.select("group", "node", "label", "weight").distinct()
    return members.withColumn("active", col("label") != col("group"))


def _link_similar_docs(batches: Batches, minhash: MinHashConfig) -> Batches:
    """Yield the sets of labels connected by verified links within each tile."""
    for batch, tile_offsets in rebatch_by_key(slices(batches, "text"), *TILE_KEY):
        verifier = _SimilarityVerifier(batch["text"], minhash)
        (labels,) = columns(batch, "label")
        connected_sets = [
            members
            for start, end in pairwise(tile_offsets)
            for members in verifier.connect(start, labels[start:end])
        ]
        yield pa.record_batch(
            {"members": pa.array(connected_sets, pa.list_(pa.int64()))}
        )


class _SimilarityVerifier:
    def __init__(self, texts: pa.Array, minhash: MinHashConfig):
        shingles = Shingles(texts, minhash.shingle_words)
        self.minhash = minhash
        self.buckets = minhash.buckets(shingles)
        self.signatures = minhash.test_signatures(shingles)
        self.sets = shingles.exact_sets()
        self.marked = np.zeros(len(shingles.hashes), bool)

    def connect(self, start: int, labels: np.ndarray) -> list[list[int]]:
        """Merge the ``labels`` of similar texts in the tile that begins at offset ``start``."""
        current_labels, merged = labels.copy(), {}
        for position, text_idx in enumerate(range(start, start + len(labels) - 1)):
            label = current_labels[position]
            shingles = self.sets[text_idx]
            candidates = (
                text_idx + 1 + np.flatnonzero(current_labels[position + 1 :] != label)
            )
            candidates = candidates[
                (self.buckets[candidates] == self.buckets[text_idx]).any(axis=1)
            ]
            self.marked[shingles] = True
            for other_idx in self.minhash.survivors(
                self.signatures, text_idx, candidates
            ):
                other_label = current_labels[other_idx - start]
                other_shingles = self.sets[other_idx]
                if other_label == label:
                    continue
                n_shared = int(np.count_nonzero(self.marked[other_shingles]))
                if self.minhash.is_similar(
                    n_shared, len(shingles) + len(other_shingles) - n_shared
                ):
                    current_labels[current_labels == other_label] = label
                    merged.setdefault(label, [label]).extend(
                        merged.pop(other_label, [other_label])
                    )
            self.marked[shingles] = False
        return list(merged.values())
