"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

Each document gets two small collections of half keys, and each (left, right) pair forms the key of one hash table, so
196 tables of four minhashes need only 56 minhashes instead of 784. All links are verified on the full shingle sets.

Pairs within a bucket are never enumerated. Identical sets are deduplicated first. Each document is then compared only
with the most representative members of its buckets, which clusters near duplicates in linear time. This leaves pairs
that share a bucket but not yet a connected component. While many remain, as with templated texts, further rounds
compare each document with a few likely candidates from its buckets and merge the components. The remaining pairs are
found by prefix filtering on their rarest shingles, with an exact bound on their overlap. The cost is only quadratic
when many texts all fall just below the similarity threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.llm import arrays, bloom
from hoopmart.llm.components import find_min_reachable_nodes
from hoopmart.llm.corpus import Workspace, persist_result, get_unique_column_name
from hoopmart.operators.frames import aggregate, join_skewed, union_all
from hoopmart.operators.ranking import row_number, top_k

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Links missed by the initial pivot comparisons are found later among the remaining pairs.
_PIVOTS_PER_MEMBER = 2
# Comparisons per member in a sampling round, and the remaining pairs per shingle entry above which a round pays off.
_PARTNERS_PER_ROUND, _PAIRS_PER_ENTRY = 6, 16
_SKETCH_SCHEMA = "node bigint, fingerprint bigint, size bigint, halves array<bigint>"
_SHINGLE_SET_SCHEMA = f"{_SKETCH_SCHEMA}, shingles array<bigint>"


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Documents are linked if their word shingle sets have Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 75
    halves_per_side: int = 14
    hashes_per_half: int = 2

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no bucket: by default 2e-5 at similarity 0.75 and 1e-6 at 0.8."""
        side_miss_probability = (
            1 - similarity**self.hashes_per_half
        ) ** self.halves_per_side
        return 1 - (1 - side_miss_probability) ** 2

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the size of each set."""
        data, offsets = arrays.concat_text_bytes(pc.ascii_lower(texts))
        word_hashes, word_counts = arrays.hash_words(data, offsets, _IS_WORD_BYTE[data])
        # Pad each text with empty words so that a short text forms its single shingle without a special case.
        pad_width = self.shingle_words - 1
        padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), pad_width), 0)
        shingle_counts = np.maximum(word_counts - pad_width, np.minimum(word_counts, 1))
        text_indices, positions = arrays.expand_group_indices(shingle_counts)
        text_starts = np.cumsum(word_counts + pad_width) - word_counts - pad_width
        shingles = arrays.hash_word_patterns(padded, range(self.shingle_words))[
            text_starts[text_indices] + positions
        ]
        for text_shingles in np.split(shingles, np.cumsum(shingle_counts)[:-1]):
            text_shingles.sort()
        distinct = arrays.find_run_starts(text_indices, shingles)
        return shingles[distinct], np.bincount(
            text_indices[distinct], minlength=len(word_counts)
        )

    def sketch(
        self, batches: Iterable[pa.RecordBatch], with_sets: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Replace each row's text with its shingle set's size, fingerprint and half keys, and optionally the set."""
        num_halves = 2 * self.halves_per_side
        permutations = arrays.generate_odd_multipliers(
            num_halves * self.hashes_per_half, seed=1
        ).reshape(num_halves, -1)
        for batch in arrays.split_batches(batches):
            shingles, sizes = self.shingle_sets(batch["text"])
            non_empty = sizes > 0
            starts = (np.cumsum(sizes) - sizes)[non_empty]
            minhashes = np.zeros(
                (self.hashes_per_half, len(sizes), num_halves), np.uint64
            )
            for (half_index, hash_index), multiplier in np.ndenumerate(permutations):
                minhashes[hash_index, non_empty, half_index] = np.minimum.reduceat(
                    shingles * multiplier, starts
                )
            keys = np.arange(num_halves, dtype=np.uint64)
            for minhash in minhashes:
                keys = arrays.mix64(keys + minhash)
            key_lists = arrays.to_list_array(
                keys.ravel().view(np.int64), np.full(len(sizes), num_halves)
            )
            columns = {
                "fingerprint": _fingerprint_shingle_sets(shingles, sizes),
                "size": sizes,
                "halves": key_lists,
            }
            if with_sets:
                columns["shingles"] = arrays.to_list_array(
                    shingles.view(np.int64), sizes
                )
            yield pa.record_batch(
                {name: batch[name] for name in batch.column_names if name != "text"}
                | columns
            )


def find_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each (``doc_id``, ``text``) row.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle forms a single shingle.
    ``component_id`` is the smallest ID in the connected component, and the document with that ID is marked ``kept``.

    Null texts and texts without words have an empty set and no links. Long texts are compared on their full set.
    Duplicate rows get the same result, while different texts that share an ID are evaluated separately. A row with a
    null ID has no links and a null component, and is kept. Other columns are ignored, and empty input produces empty
    output.
    """
    with Workspace(documents.sparkSession) as workspace:
        nodes = union_all(
            _assign_node_ids(
                documents.select("doc_id", "text"),
                workspace.stage(_find_duplicate_ids(documents)),
                "node",
            )
        )
        clustered = _cluster_documents(nodes, method, workspace).selectExpr(
            "doc_id", "n_shingles", "first.doc_id AS component_id"
        )
        return persist_result(
            clustered.selectExpr("*", "doc_id <=> component_id AS kept")
        )


def drop_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Keep exactly one row with the smallest ID from each ``find_near_duplicates`` cluster, plus all null-ID rows."""
    node_col = get_unique_column_name(documents, "node")
    unique_id_rows, duplicate_id_rows = _assign_node_ids(
        documents, persist_result(_find_duplicate_ids(documents)), node_col
    )
    with Workspace(documents.sparkSession) as workspace:
        nodes = union_all([unique_id_rows, duplicate_id_rows]).selectExpr(
            "doc_id", "text", f"{node_col} AS node"
        )
        nodes_to_drop = persist_result(
            _cluster_documents(nodes, method, workspace)
            .filter("node <> first.node")
            .selectExpr(f"node AS {node_col}")
        )
    rows = union_all([unique_id_rows, duplicate_id_rows.dropDuplicates([node_col])])
    return rows.join(nodes_to_drop, node_col, "left_anti").select(
        *(f"`{name}`" for name in documents.columns)
    )


def _find_duplicate_ids(documents: DataFrame) -> DataFrame:
    return (
        documents.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )


def _assign_node_ids(
    documents: DataFrame, duplicate_ids: DataFrame, node: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into unique IDs, where ``node`` is the ID, and duplicate IDs, where it is a hash of ID and text."""
    return (
        documents.join(duplicate_ids, "doc_id", "left_anti").selectExpr(
            "*", f"bigint(doc_id) AS {node}"
        ),
        documents.join(duplicate_ids, "doc_id", "left_semi").selectExpr(
            "*", f"xxhash64(doc_id, text) AS {node}"
        ),
    )


def _cluster_documents(
    nodes: DataFrame, method: MinHash, workspace: Workspace
) -> DataFrame:
    """Return each row's ``doc_id``, ``node`` and ``n_shingles``, with its component's minimum (ID, node) as ``first``."""
    texts = nodes.selectExpr("bigint(doc_id)", "node", "text")
    sketches = workspace.stage(
        texts.mapInArrow(method.sketch, f"doc_id bigint, {_SKETCH_SCHEMA}")
    )
    distinct_sketches, duplicate_links = _deduplicate_sketches(
        sketches.filter("node IS NOT NULL AND size > 0"), workspace
    )
    members, metrics = workspace.stage_measured(
        _filter_to_shared_half_keys(distinct_sketches, method), members="count(*)"
    )
    member_filter = bloom.broadcast_bloom_filter(
        members.selectExpr("xxhash64(node) AS hash"), metrics["members"]
    )
    member_texts = texts.select("node", "text").filter(
        bloom.may_contain(member_filter, F.xxhash64("node"))
    )
    member_texts = member_texts.join(members, "node", "left_semi").distinct()
    sets = workspace.stage(
        member_texts.mapInArrow(
            partial(method.sketch, with_sets=True), _SHINGLE_SET_SCHEMA
        )
    )

    links = duplicate_links.unionByName(
        _confirmed(_pairs_with_pivots(members, method), sets, method)
    )
    components = _resolve_components(
        workspace.stage(find_min_reachable_nodes(links, workspace)),
        members,
        sets,
        method,
        workspace,
    )
    canonical_docs = aggregate(
        sketches.join(components, "node"),
        ["component"],
        "min(struct(doc_id, node)) AS first",
    )
    clustered = sketches.join(
        join_skewed(components, canonical_docs, "component"), "node", "left"
    )
    return clustered.selectExpr(
        "doc_id",
        "node",
        "size AS n_shingles",
        "coalesce(first, struct(doc_id, node)) AS first",
    )


def _resolve_components(
    components: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    method: MinHash,
    workspace: Workspace,
) -> DataFrame:
    """Merge components until no links remain between them. Sampling only saves work; the final search is exhaustive."""
    previous_pair_count = math.inf
    for iteration in count():
        labeled_members = members.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        unresolved_sets = workspace.stage(
            sets.join(_find_unresolved_members(labeled_members), "node")
        )
        shingle_index, metrics = workspace.stage_measured(
            _build_candidate_shingle_index(unresolved_sets, method, workspace),
            entries="count(*)",
            pairs="coalesce(sum(IF(component = largest_part, 0D, holders)), 0)",
        )
        is_last_round = (
            not _PAIRS_PER_ENTRY * metrics["entries"]
            < metrics["pairs"]
            < 0.9 * previous_pair_count
        )
        pairs = (
            _find_remaining_candidate_pairs(shingle_index)
            if is_last_round
            else _sample_candidate_pairs(
                labeled_members, unresolved_sets, seed=iteration
            )
        )
        components = workspace.stage(
            _merge_components(
                components, _confirmed(pairs, unresolved_sets, method), workspace
            )
        )
        if is_last_round:
            return components
        previous_pair_count = metrics["pairs"]


def _fingerprint_shingle_sets(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    ends = np.cumsum(sizes)
    return (prefix_sums[ends] - prefix_sums[ends - sizes]).view(np.int64)


def _deduplicate_sketches(
    sketches: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, and links to it from the documents with that set."""
    dedup_keys = ["fingerprint", "size", "halves"]
    distinct_sketches = workspace.stage(
        aggregate(sketches, dedup_keys, "min(node) AS node", "count(*) AS copies")
    )
    canonical_nodes = distinct_sketches.filter("copies > 1").selectExpr(
        *dedup_keys, "node AS dst"
    )
    return distinct_sketches, sketches.join(canonical_nodes, dedup_keys).selectExpr(
        "node AS src", "dst"
    )


def _filter_to_shared_half_keys(sketches: DataFrame, method: MinHash) -> DataFrame:
    """Return the documents that may share a bucket, keeping only the ``lefts`` and ``rights`` shared with others.

    A bucket key can only collide if both of its halves do, so most documents never need one. ``typicality`` measures
    how frequent a document's half keys are; it is highest for the original text in a group of near duplicates.
    """
    half_keys = sketches.selectExpr(
        "node", "size", "copies", "posexplode(halves) AS (slot, half)"
    )
    shared_keys = aggregate(half_keys, ["half"], "count(*) AS holders").filter(
        "holders > 1"
    )
    return aggregate(
        join_skewed(half_keys, shared_keys, "half"),
        ["node", "size", "copies"],
        "sum(holders) AS typicality",
        f"collect_list(half) FILTER (WHERE slot < {method.halves_per_side}) AS lefts",
        f"collect_list(half) FILTER (WHERE slot >= {method.halves_per_side}) AS rights",
    ).filter("size(lefts) > 0 AND size(rights) > 0")


def _explode_lsh_buckets(members: DataFrame) -> DataFrame:
    """Explode each member into one row per (left, right) pair of half keys."""
    pairs = members.selectExpr("*", "explode(lefts) AS left_half").selectExpr(
        "*", "explode(rights) AS right_half"
    )
    return pairs.selectExpr("*", "left_half ^ right_half AS bucket")


def _pairs_with_pivots(members: DataFrame, method: MinHash) -> DataFrame:
    """Pair each member with the top few pivots of its buckets. A pivot has the highest ``typicality`` in its bucket.

    Ties are broken by the most exact duplicates, then by the smallest shingle set.
    """
    bucket_entries = _explode_lsh_buckets(members)
    pivot_expr = "min(struct(-typicality, -copies, size, node)) AS pivot"
    pivots = aggregate(
        bucket_entries, ["bucket"], pivot_expr, "count(*) AS members"
    ).filter("members > 1")
    size_filter = f"100 * least(size, pivot.size) >= {method.percent} * greatest(size, pivot.size)"
    candidates = join_skewed(bucket_entries, pivots, "bucket").filter(
        f"node <> pivot.node AND {size_filter}"
    )
    ranked_pivots = aggregate(
        candidates, ["node"], "sort_array(collect_set(pivot)).node AS pivots"
    )
    return ranked_pivots.selectExpr(
        f"explode(slice(pivots, 1, {_PIVOTS_PER_MEMBER})) AS src", "node AS dst"
    )


def _sample_candidate_pairs(
    labeled_members: DataFrame, sets: DataFrame, seed: int
) -> DataFrame:
    """Sample one member per bucket, then pair each document with its buckets' top few samples by shared half keys."""
    bucket_entries = _explode_lsh_buckets(
        labeled_members.join(sets, "node", "left_semi")
    )
    samples = aggregate(
        bucket_entries,
        ["bucket"],
        f"min_by(node, xxhash64(node, bucket, {seed})) AS src",
    )
    pairs = (
        join_skewed(bucket_entries, samples, "bucket")
        .selectExpr("src", "node AS dst")
        .distinct()
    )
    for endpoint in ("src", "dst"):
        endpoint_attrs = sets.selectExpr(
            f"node AS {endpoint}",
            f"component AS {endpoint}_component",
            f"halves AS {endpoint}_halves",
        )
        pairs = pairs.join(endpoint_attrs, endpoint)
    agreement_expr = "size(array_intersect(src_halves, dst_halves)) AS agreement"
    pairs = (
        pairs.filter("src_component <> dst_component")
        .selectExpr("*", agreement_expr)
        .drop("src_halves", "dst_halves")
    )
    return top_k(pairs, ["dst"], ["agreement DESC", "src"], _PARTNERS_PER_ROUND, "rank")


def _find_unresolved_members(labeled_members: DataFrame) -> DataFrame:
    """Return the members, with their ``component``, that share both a left and a right half key with other components."""
    half_keys = labeled_members.selectExpr(
        "*", "posexplode(concat(lefts, rights)) AS (slot, half)"
    )
    half_keys = half_keys.selectExpr(
        "node", "component", "half", "slot < size(lefts) AS is_left"
    )
    cross_component_keys = aggregate(
        half_keys, ["half"], "min(component) < max(component) AS is_mixed"
    ).filter("is_mixed")
    matched_half_keys = join_skewed(
        half_keys, cross_component_keys, "half", "left_semi"
    )
    side_flags = aggregate(
        matched_half_keys,
        ["node", "component"],
        "min(is_left) < max(is_left) AS has_both",
    )
    return side_flags.filter("has_both").drop("has_both")


def _build_candidate_shingle_index(
    sets: DataFrame, method: MinHash, workspace: Workspace
) -> DataFrame:
    """Index the prefix shingles that could still produce a link. ``holders`` is the number of prefixes containing each."""
    prefix_shingles = workspace.stage(_select_prefix_shingles(sets, method))
    component_stats = aggregate(
        prefix_shingles,
        ["shingle", "component"],
        "count(*) AS members",
        "min(size) AS smallest",
    )
    shingle_stats = aggregate(
        component_stats,
        ["shingle"],
        "count(*) AS parts",
        "sum(members) AS holders",
        "min(smallest) AS smallest",
        "max(struct(members, component)).component AS largest_part",
    )
    return join_skewed(
        prefix_shingles, shingle_stats.filter("parts > 1"), "shingle"
    ).filter("reach >= smallest")


def _find_remaining_candidate_pairs(shingle_index: DataFrame) -> DataFrame:
    """Return all cross-component pairs of sets that could meet the similarity threshold."""
    # Keep the largest component on one side of the self-join so that its members are never paired with each other.
    join_condition = """a.shingle = b.shingle AND (b.component = b.largest_part OR a.component < b.component)
        AND a.size <= b.reach AND b.size <= a.reach"""
    pairs = (
        shingle_index.filter("component <> largest_part")
        .alias("a")
        .join(shingle_index.alias("b"), F.expr(join_condition))
    )
    endpoint_exprs = [
        "a.node AS src",
        "b.node AS dst",
        "a.component AS src_component",
        "b.component AS dst_component",
    ]
    return pairs.selectExpr(*endpoint_exprs).distinct()


def _select_prefix_shingles(sets: DataFrame, method: MinHash) -> DataFrame:
    """Select the shingles that could be the rarest one a document shares with a near duplicate in another component.

    The overlap is then limited to that shingle and the more frequent ones, which caps the size of the other set at
    ``reach``. Shingles that occur in only one component are skipped because no cross-component pair can share them.
    """
    shingles = sets.selectExpr(
        "node", "size", "component", "explode(shingles) AS shingle"
    )
    shingle_counts = aggregate(
        shingles,
        ["shingle"],
        "count(*) AS holders",
        "min(component) < max(component) AS is_shared",
    )
    max_overlap_expr = (
        f"bigint({row_number(['node'], ['holders DESC', 'shingle'])}) AS overlap"
    )
    ranked = join_skewed(
        shingles, shingle_counts.filter("is_shared"), "shingle"
    ).selectExpr("*", max_overlap_expr)
    max_size_expr = (
        f"{100 + method.percent} * overlap DIV {method.percent} - size AS reach"
    )
    prefix_shingles = ranked.filter(f"100 * overlap >= {method.percent} * size")
    return prefix_shingles.selectExpr(
        "node", "component", "size", "shingle", max_size_expr
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, method: MinHash) -> DataFrame:
    """Return the (``src``, ``dst``) pairs that share a bucket and whose full shingle sets meet the threshold."""
    joined = pairs
    for endpoint, alias in (("src", "one"), ("dst", "other")):
        joined = joined.join(
            sets.selectExpr(
                f"node AS {endpoint}", f"struct(size, halves, shingles) AS {alias}"
            ),
            endpoint,
        )
    for side_start in (1, 1 + method.halves_per_side):
        joined = joined.filter(
            f"arrays_overlap(slice(one.halves, {side_start}, {method.halves_per_side}), other.halves)"
        )
    overlap_expr = "bigint(size(array_intersect(one.shingles, other.shingles)))"
    is_similar = f"{100 + method.percent} * {overlap_expr} >= {method.percent} * (one.size + other.size)"
    return joined.filter(is_similar).select(*pairs.columns)


def _merge_components(
    components: DataFrame, links: DataFrame, workspace: Workspace
) -> DataFrame:
    """Merge the components connected by ``links`` and return the updated node assignments."""
    merges = find_min_reachable_nodes(
        links.selectExpr("src_component AS src", "dst_component AS dst"), workspace
    )
    remapped = components.join(
        merges.selectExpr("node AS component", "component AS merged"),
        "component",
        "left",
    )
    return (
        remapped.selectExpr("node", "coalesce(merged, component) AS component")
        .unionByName(merges)
        .distinct()
    )
