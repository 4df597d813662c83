"""Near-duplicate detection using bottom-k MinHash sketches from a single hash function.

Documents with identical shingle sets form one *node*. Nodes are indexed by their sketch values,
but the posting lists are never expanded into pairs. Instead, lists that share their most central
member, the *hub*, form one neighbourhood. Tasks process its shingle sets in bounded blocks, filter
by the union-sketch estimate, verify on the full sets, and emit only edges that merge components.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from farestage.functions.arithmetic import max_by_weight, zero_if_null
from farestage.llm.arrays import split_batches_by_bytes, flatten_bytes, flatten_lists
from farestage.llm.components import (
    find_connected_components,
    merge_components,
    with_root,
)
from farestage.llm.documents import (
    KEY,
    pack_key_columns,
    select_keyed_texts,
    disable_broadcast,
    pack_rows,
)
from farestage.llm.shingles import (
    SimilarityConfig,
    merge_cluster_labels,
    compute_shingle_sets,
)
from farestage.llm.tiles import assign_tile_pairs
from farestage.scratch import keeps_only_result, materialize

_SHINGLES_PER_BLOCK = 1 << 19
_BATCH_BYTES = 1 << 18
_HASH_LIST_TYPE = pa.list_(pa.int64())


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    *,
    block_nodes: int = 256
) -> DataFrame:
    """Cluster documents into connected components by exact Jaccard similarity >= ``rule.percent``.

    Returns one row per input row: the key columns, ``n_shingles``, ``component_id`` (the smallest
    id in the component) and ``kept`` (whether the row has that id). Null, empty and blank texts
    have no shingles and match nothing; all other texts are shingled in full. Duplicate rows get
    the same result. Null ids sort last, so such a row is kept only if every id in its component is
    null, in which case ``component_id`` is null too. Empty input produces empty output. Each task
    compares about ``block_nodes`` sets at a time.
    """
    keyed_docs = select_keyed_texts(docs)
    sketches = materialize(
        keyed_docs.mapInArrow(
            partial(_compute_sketches, rule),
            "doc_id long, text_hash long, n_shingles long, digest binary, sketch array<long>",
        )
    )
    nodes = materialize(_deduplicate_shingle_sets(sketches))
    load = greatest(lit(1 / block_nodes), col("n_shingles") / _SHINGLES_PER_BLOCK)
    members = _build_candidate_neighbourhoods(nodes, rule, least(load, lit(1.0)))
    candidates = nodes.join(members, "node", "semi")
    shingle_sets = disable_broadcast(
        materialize(_compute_full_shingle_sets(keyed_docs, candidates, rule))
    )
    roots = find_connected_components(_link_within_blocks(members, shingle_sets, rule))
    roots = _link_across_blocks(
        members.filter(col("blocks") > 1), shingle_sets, roots, rule
    )

    labeled_nodes = with_root(nodes.select("node", "digest", "key.doc_id"), roots)
    component_ids = materialize(
        labeled_nodes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    digest_components = labeled_nodes.join(component_ids, "root").select(
        "digest", "component_id"
    )
    component = coalesce("component_id", "doc_id")
    return sketches.join(digest_components, "digest", "left").select(
        *KEY,
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the original rows kept by :func:`near_duplicate_groups`, deduplicated by key."""
    representatives = pack_key_columns(near_duplicate_groups(docs, rule).filter("kept"))
    return (
        pack_rows(docs)
        .dropDuplicates(["key"])
        .join(representatives, "key", "semi")
        .select("row.*")
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    min_key = min_by(struct(*KEY), struct(isnull("doc_id"), *KEY)).alias("key")
    shared_columns = (first(name).alias(name) for name in ("n_shingles", "sketch"))
    nodes = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(min_key, *shared_columns)
    )
    return nodes.withColumn("node", monotonically_increasing_id())


@keeps_only_result
def _build_candidate_neighbourhoods(
    nodes: DataFrame, rule: SimilarityConfig, load: Column
) -> DataFrame:
    """Return (``hub``, ``node``) pairs with the node's ``load`` and the hub's number of ``blocks``.

    Uses prefix filtering: sketches that must share m of their s values also share one of their
    s - m + 1 rarest, so only those are indexed. This keeps boilerplate out of the posting lists
    without losing any pair that passes the sketch filter.
    """
    sketch_length = least("n_shingles", lit(rule.sketch_size))
    postings = nodes.select("node", "n_shingles", explode("sketch").alias("value"))
    shared_values = materialize(
        postings.groupBy("value").count().filter(col("count") > 1)
    )
    ranked = (
        postings.join(shared_values, "value")
        .groupBy("node", "n_shingles")
        .agg(
            sort_array(collect_list(struct("count", "value"))).alias("shared"),
            F.sum("count").alias("centrality"),
        )
    )
    # The union of a small set and any near duplicate fits in a sketch, so the estimate is exact.
    is_exact = 100 * col("n_shingles") <= rule.percent * rule.sketch_size
    min_overlap = when(is_exact, ceil(sketch_length * rule.percent / 100)).otherwise(
        ceil(sketch_length * rule.least_shared() / rule.sketch_size)
    )
    # Values unique to this node's sketch are the rarest, so they count toward the prefix length.
    prefix = F.slice(
        "shared.value", 1, greatest(F.size("shared") - min_overlap + 1, lit(0))
    )
    prefix_postings = materialize(
        ranked.select(
            "node", "centrality", load.alias("load"), explode(prefix).alias("value")
        )
    )
    posting_stats = prefix_postings.groupBy("value").agg(
        max_by_weight("node", "centrality").alias("hub"), count("*").alias("size")
    )
    hubs = materialize(posting_stats.filter(col("size") > 1))
    members = materialize(
        prefix_postings.join(hubs, "value").select("hub", "node", "load").distinct()
    )
    block_counts = materialize(
        members.groupBy("hub").agg(ceil(F.sum("load")).alias("blocks"))
    )
    return members.join(block_counts, "hub")


def _compute_full_shingle_sets(
    keyed_docs: DataFrame, nodes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in _shingle_batches(batches, rule):
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": pa.array(shingle_sets, _HASH_LIST_TYPE),
                }
            )

    candidate_docs = pack_key_columns(keyed_docs).join(
        disable_broadcast(nodes.select("key", "node")), "key"
    )
    node_texts = candidate_docs.select("node", "text").dropDuplicates(["node"])
    return node_texts.mapInArrow(compute_shingles, "node long, shingles array<long>")


def _link_within_blocks(
    members: DataFrame, shingle_sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Find near-duplicate edges within each block.

    The hub is replicated to all its blocks, so a cluster of near duplicates links in linear time.
    """
    is_hub = col("node") == col("hub")
    block_ids = when(is_hub, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(pmod(xxhash64("node"), "blocks"))
    )
    assignments = members.join(shingle_sets, "node").withColumn(
        "block", explode(block_ids)
    )
    return _link_near_duplicates(
        assignments.withColumn("root", col("node")), ["hub", "block"], is_hub, rule
    )


def _link_across_blocks(
    members: DataFrame,
    shingle_sets: DataFrame,
    roots: DataFrame,
    rule: SimilarityConfig,
) -> DataFrame:
    """Update ``roots`` with near-duplicate edges that cross blocks.

    Nodes outside a neighbourhood's largest component are compared with all its other nodes.
    """
    if members.isEmpty():
        return roots
    labeled_members = materialize(with_root(members, roots))
    component_sizes = labeled_members.groupBy("hub", "root").count()
    largest_components = component_sizes.groupBy("hub").agg(
        max_by_weight("root", "count").alias("main"), count("*").alias("groups")
    )
    multi_component_hubs = materialize(
        largest_components.filter(col("groups") > 1).drop("groups")
    )
    if multi_component_hubs.isEmpty():
        return roots
    candidates = _prune_candidates(
        materialize(
            labeled_members.join(multi_component_hubs, "hub").join(shingle_sets, "node")
        ),
        rule,
    )
    in_largest = col("root") == col("main")
    assignments = assign_tile_pairs(candidates, "hub", ~in_largest, col("load"))
    return merge_components(
        roots,
        _link_near_duplicates(
            assignments, ["hub", "low_tile", "high_tile"], in_largest, rule
        ),
    )


def _prune_candidates(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Drop nodes with too many shingles unique within their neighbourhood to reach the threshold.

    A node with p unique shingles out of n shares at most n - p with another node. Their union has
    at least n shingles, and at least p more than the smallest set. This bound causes no false
    negatives and removes the many documents that only have a long passage in common.
    """
    size = F.size("shingles").cast("long")
    hubs = members.filter(col("node") == col("hub")).select("hub", "shingles")
    non_hub_shingles = members.join(materialize(hubs.toDF("hub", "own")), "hub").select(
        "hub", "node", explode(array_except("shingles", "own")).alias("shingle")
    )
    shingle_counts = non_hub_shingles.groupBy("hub", "shingle").agg(
        F.min("node").alias("node"), count("*").alias("holders")
    )
    unique_counts = (
        shingle_counts.filter(col("holders") == 1).groupBy("hub", "node").count()
    )
    min_sizes = materialize(members.groupBy("hub").agg(F.min(size).alias("smallest")))
    member_stats = members.join(unique_counts, ["hub", "node"], "left").join(
        min_sizes, "hub"
    )
    min_union_size = greatest(size, zero_if_null("count") + col("smallest"))
    can_reach_threshold = (
        100 * (size - zero_if_null("count")) >= rule.percent * min_union_size
    )
    return materialize(
        member_stats.filter(can_reach_threshold).drop("count", "smallest")
    )


def _link_near_duplicates(
    assignments: DataFrame,
    group_keys: list[str],
    is_central: Column,
    rule: SimilarityConfig,
) -> DataFrame:
    """Return an edge from each ``root`` to the smallest root connected to it within its group."""
    min_overlap = rule.least_shared()

    def find_edges(block: pa.Table) -> pa.Table:
        block = block.sort_by([("is_central", "descending")])
        values, offsets = flatten_lists(block["shingles"].combine_chunks())
        labels = block["root"].to_numpy()
        merged_labels = merge_cluster_labels(
            values.to_numpy(), offsets, labels, rule, min_overlap
        )
        unique_labels, first_indices = np.unique(labels, return_index=True)
        return pa.table({"a": unique_labels, "b": merged_labels[first_indices]})

    rows = assignments.select(
        *group_keys, "node", "root", "shingles", is_central.alias("is_central")
    )
    return rows.groupBy(*group_keys).applyInArrow(find_edges, "a long, b long")


def _compute_sketches(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, shingle_sets in _shingle_batches(batches, rule):
        yield pa.record_batch(
            {
                **{name: batch[name] for name in KEY},
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "digest": [xxh3_128_digest(hashes) for hashes in shingle_sets],
                "sketch": pa.array(
                    [hashes[: rule.sketch_size] for hashes in shingle_sets],
                    _HASH_LIST_TYPE,
                ),
            }
        )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        yield batch, compute_shingle_sets(*flatten_bytes(batch["text"]), rule.words)
