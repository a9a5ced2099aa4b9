"""Group documents by exact Jaccard similarity of word shingles, using prefix filtering with multiple global orderings.

Two sets can meet a similarity threshold only if their prefixes overlap under *every* global token ordering.
Following Rong et al., "Efficient and scalable processing of string similarity join" (2013), candidates
are generated under a rarest-first ordering and must share enough prefix tokens under each additional ordering
before their full sets are fetched and verified. The additional orderings also start with rare tokens: they keep
the frequency bands in order and only permute the tokens within each band. Shingles are 64-bit hashes.

Groups are never expanded into all pairs. Identical sets are deduplicated into one node. Each node is first compared
with the leaders of its prefix tokens (the most typical nodes indexed under them), which connects a group of near
duplicates in one or two comparisons per member. Only candidates still in different components are then compared,
in tiles.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classgauge.llm.arrays import (
    factorize,
    hash_strings,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    hash_uint64,
)
from classgauge.llm.blocks import BLOCK_BYTES, with_corpus_counts
from classgauge.llm.components import find_connected_components
from classgauge.llm.tables import StoredRows, document_key, scratch_tables, materialize
from classgauge.llm.words import split_words, text_or_empty
from classgauge.runtime import get_salt_count

TokenOrdering = Callable[[Column], Column]

# Additional token orderings within a frequency band: most frequent first, and by hash only.
EXTRA_ORDERINGS: tuple[TokenOrdering, ...] = (F.reverse, F.sort_array)

# Token counts within a band differ by less than a factor of 2 ** _BAND_BITS.
_BAND_BITS = 3
_NODES_PER_TILE = 128


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their row indices, sorted by row and then hash."""
    words = split_words(pc.ascii_lower(texts))
    num_words = len(words.row)
    rows = np.append(words.row, np.full(width, -1))
    word_hashes = np.append(
        hash_strings(words.vocabulary)[words.code], np.zeros(width, np.uint64)
    )
    hashes = np.zeros(num_words, np.uint64)
    for offset in range(width):
        in_same_row = rows[offset : offset + num_words] == words.row
        hashes = hash_uint64(
            hashes + word_hashes[offset : offset + num_words] * in_same_row
        )
    is_shingle_start = in_same_row | run_start_mask(words.row)
    unique_hashes, codes = np.unique(hashes[is_shingle_start], return_inverse=True)
    packed_keys = np.sort(words.row[is_shingle_start] << 32 | codes)
    packed_keys = packed_keys[run_start_mask(packed_keys)]
    return unique_hashes[packed_keys & 0xFFFFFFFF], packed_keys >> 32


def _min_overlap(size, percent: int):
    """Return the minimum number of tokens that a set of this size must share with any match."""
    return -(-size * percent // 100)


def _find_band_starts(counts: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Return each set's frequency band offsets, given the concatenation of the sets' ascending ``counts``."""
    offsets = sizes_to_offsets(sizes)
    is_band_start = run_start_mask(
        (np.frexp(counts.astype(np.float32))[1] - 1) // _BAND_BITS
    )
    is_band_start[offsets[:-1][sizes > 0]] = True
    starts = np.flatnonzero(is_band_start)
    rows = offsets.searchsorted(starts, "right") - 1
    return to_list_array(
        np.bincount(rows, minlength=len(sizes)), starts - offsets[rows]
    )


def _build_ordered_sets(
    docs: pa.RecordBatch, counts, hashes, rows, percent: int
) -> pa.Table:
    """Return each set's size and its shared tokens, rarest first. Tokens are omitted if too few are shared to match.

    Tokens unique to one document sort first under every ordering, so only their count is needed.
    """
    sizes = np.bincount(rows, minlength=len(docs))
    shared_sizes = np.bincount(rows[counts > 1], minlength=len(docs))
    can_match = (sizes > 0) & (shared_sizes >= _min_overlap(sizes, percent))
    token_mask = can_match[rows] & (counts > 1)
    sort_order = np.lexsort((counts[token_mask], rows[token_mask]))
    offsets = sizes_to_offsets(sizes)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.table(
        {
            "document": docs["document"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary(), mask=~can_match),
            "typicality": np.bincount(rows, np.log(counts), len(docs))
            / np.maximum(sizes, 1),
            "tokens": to_list_array(
                shared_sizes * can_match, hashes[token_mask][sort_order].view(np.int64)
            ),
            "band_starts": _find_band_starts(
                counts[token_mask][sort_order], shared_sizes * can_match
            ),
        }
    )


def _prefix_tokens(ordered_tokens: Column, percent: int) -> Column:
    """Return the shortest prefix of a node's tokens such that the remaining tokens alone cannot produce a match."""
    return F.slice(
        ordered_tokens,
        1,
        (F.size("tokens") - F.ceil(F.col("size") * percent / 100) + 1).cast("int"),
    )


def _build_prefix_index(nodes: DataFrame, percent: int) -> DataFrame:
    """Index each node's prefix tokens under the primary ordering. ``rest`` counts the tokens from that position on."""
    prefix = _prefix_tokens(F.col("tokens"), percent)
    entries = nodes.select(
        "node", "size", F.size("tokens").alias("count"), prefix.alias("prefix")
    )
    entries = entries.select(
        "node", "size", "count", F.posexplode("prefix").alias("place", "token")
    )
    return entries.select(
        "token", "node", "size", (F.col("count") - F.col("place")).alias("rest")
    )


def _passes_positional_filter(
    remaining_tokens: Column, other_size: str, percent: int
) -> Column:
    """Return whether enough tokens remain, from the first common token on, for sets of these sizes to match."""
    return remaining_tokens * (100 + percent) >= percent * (
        F.col("size") + F.col(other_size)
    )


def _tile_id(node_col: str) -> Column:
    return F.pmod(F.xxhash64(node_col), F.col("tiles"))


def _pair_with_leaders(entries: DataFrame) -> DataFrame:
    """Pair each node with the most typical and the most frequent leader among its prefix tokens."""
    leader_counts_df = (
        entries.filter("node <> leader")
        .groupBy("node", "leader")
        .agg(F.count("*").alias("tokens"))
    )
    selected_leaders = F.array(
        F.min("leader"), F.min_by("leader", F.struct(-F.col("tokens"), "leader"))
    )
    node_leaders_df = leader_counts_df.groupBy("node").agg(
        F.array_distinct(selected_leaders).alias("chosen")
    )
    return node_leaders_df.select("node", F.explode("chosen").alias("other"))


def _assign_balanced_cells(pairs: DataFrame) -> DataFrame:
    """Hash materialized pairs into cells by ``node``. Each has at most two pairs, so popular leaders cause no skew."""
    num_cells = max(
        pairs.count() // _NODES_PER_TILE, get_salt_count(pairs.sparkSession)
    )
    return pairs.withColumn("cell", F.pmod(F.xxhash64("node"), F.lit(num_cells)))


def _cross_component_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Return all cross-component candidate pairs. At least one node of each is outside the token leader's component."""
    remaining_tokens = F.col("rest")
    num_tiles = F.col("tiles")
    other_components_df = entries.filter("root <> leader_root").select(
        "token",
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile"),
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("node", "root", "size", "rest")
        ),
    )
    pairs = entries.withColumn("tile", _tile_id("node")).join(
        other_components_df, ["token", "tile"]
    )
    pairs = pairs.filter("root <> other_root").filter(
        _passes_positional_filter(
            F.least(remaining_tokens, "other_rest"), "other_size", percent
        )
    )
    pairs = pairs.groupBy(
        F.least("node", "other_node").alias("node"),
        F.greatest("node", "other_node").alias("other"),
    )
    pairs = pairs.agg(
        F.min("token").alias("token"), F.min_by(num_tiles, "token").alias("tiles")
    )
    return pairs.select(
        F.xxhash64("token", _tile_id("node"), _tile_id("other")).alias("cell"),
        "node",
        "other",
    )


def _count_overlaps(
    token_lists: pa.ChunkedArray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """For each index pair, count the values of the right list that occur in the left list. Lists must be non-empty.

    Each left list is marked once and probed by all its right lists in one batch, so memory scales with the lists
    rather than the pairs.
    """
    codes = factorize(pc.list_flatten(token_lists).to_numpy())
    sizes = pc.list_value_length(token_lists).to_numpy()
    offsets = sizes_to_offsets(sizes)
    marked_by = np.full(len(codes), -1, np.int32)
    overlaps = np.zeros(len(left_indices), np.int64)
    sort_order = left_indices.argsort()
    group_starts = np.flatnonzero(run_start_mask(left_indices[sort_order]))
    for left_index, pair_indices in zip(
        left_indices[sort_order[group_starts]], np.split(sort_order, group_starts[1:])
    ):
        probe_indices = right_indices[pair_indices]
        marked_by[codes[offsets[left_index] : offsets[left_index + 1]]] = left_index
        is_shared = (
            marked_by[
                codes[concat_ranges(offsets[probe_indices], sizes[probe_indices])]
            ]
            == left_index
        )
        overlaps[pair_indices] = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[probe_indices])[:-1], dtype=np.int64
        )
    return overlaps


def _filter_by_overlap(
    pairs: DataFrame,
    tokens_df: DataFrame,
    required_overlap: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Keep the materialized ``pairs`` that meet the ``required_overlap`` for their sizes in every array column.

    ``tokens_df`` has ``node``, ``size`` and the array columns. Each node's row is shuffled once per ``cell`` that
    references it.
    """

    def filter_cell(candidates: pa.Table, cell_nodes: pa.Table) -> pa.Table:
        left_indices, right_indices = (
            pc.index_in(candidates[endpoint], cell_nodes["node"]).to_numpy()
            for endpoint in ("other", "node")
        )
        sizes = cell_nodes["size"].to_numpy()
        passing = np.arange(len(candidates))
        thresholds = required_overlap(sizes[left_indices], sizes[right_indices])
        for token_lists in cell_nodes.drop_columns(["node", "home", "size"]).columns:
            passing = passing[
                _count_overlaps(
                    token_lists, left_indices[passing], right_indices[passing]
                )
                >= thresholds[passing]
            ]
        return candidates.select(["cell", "node", "other"]).take(passing)

    cell_nodes_df = pairs.select(
        "cell", F.explode(F.array("node", "other")).alias("node")
    ).distinct()
    nodes_by_cell = (
        cell_nodes_df.join(tokens_df, "node")
        .withColumnRenamed("cell", "home")
        .groupBy("home")
    )
    return (
        pairs.groupBy("cell")
        .cogroup(nodes_by_cell)
        .applyInArrow(filter_cell, "cell bigint, node bigint, other bigint")
    )


def _required_set_overlap(
    size: np.ndarray, other_size: np.ndarray, percent: int
) -> np.ndarray:
    """Return the number of tokens that two sets of these sizes must share to meet the similarity threshold."""
    return -(-(size + other_size) * percent // (100 + percent))


def _required_prefix_overlap(
    size: np.ndarray, other_size: np.ndarray, percent: int
) -> np.ndarray:
    """Return the prefix overlap required under any ordering. Other shared tokens follow the prefix that ends first."""
    max_suffix_length = _min_overlap(np.maximum(size, other_size), percent) - 1
    return np.maximum(
        _required_set_overlap(size, other_size, percent) - max_suffix_length, 1
    )


def _under_further_orders(
    pairs: DataFrame,
    nodes: DataFrame,
    percent: int,
    orders: Sequence[TokenOrdering] = EXTRA_ORDERINGS,
) -> DataFrame:
    """Keep the materialized ``pairs`` that pass the prefix filter under every ordering in ``orders``.

    Only prefixes are shuffled, truncated to 32 bits per token. Hash collisions can cause false positives but never
    false negatives.
    """

    def get_band_tokens(start: Column, band_index: Column) -> Column:
        return F.slice(
            "tokens",
            start + 1,
            F.coalesce(F.get("band_starts", band_index + 1), F.size("tokens")) - start,
        )

    def build_prefix(ordering: TokenOrdering) -> Column:
        ordered_tokens = F.flatten(
            F.transform(
                "band_starts", lambda start, i: ordering(get_band_tokens(start, i))
            )
        )
        return F.transform(
            _prefix_tokens(ordered_tokens, percent),
            lambda token: F.shiftright(token, 32).cast("int"),
        )

    prefixes = (
        build_prefix(ordering).alias(f"prefix_{i}") for i, ordering in enumerate(orders)
    )
    return _filter_by_overlap(
        pairs,
        nodes.select("node", "size", *prefixes),
        partial(_required_prefix_overlap, percent=percent),
    )


def _verified(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Keep the materialized ``pairs`` whose full token sets meet the similarity threshold."""
    token_sets_df = nodes.select("node", "size", "tokens")
    return _filter_by_overlap(
        pairs, token_sets_df, partial(_required_set_overlap, percent=percent)
    ).drop("cell")


def _verify_candidates(
    candidates: StoredRows, nodes: DataFrame, percent: int
) -> StoredRows:
    """Apply the additional prefix filters and then exact verification, replacing the stored pairs at each step."""
    filtered_pairs = candidates.replaced_by(
        _under_further_orders(candidates.rows, nodes, percent)
    )
    return filtered_pairs.replaced_by(_verified(filtered_pairs.rows, nodes, percent))


def _with_root(
    rows: DataFrame, roots_df: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component root of ``node_col`` as ``output_col``, defaulting to the node itself."""
    joined_df = rows.join(
        roots_df.select(F.col("node").alias(node_col), F.col("root").alias("found")),
        node_col,
        "left",
    )
    return joined_df.withColumn(output_col, F.coalesce("found", node_col)).drop("found")


def _build_candidate_entries(nodes: DataFrame, percent: int) -> StoredRows:
    """Return the prefix index entries that could produce a match, with their token's ``leader`` and ``tiles`` count."""
    entries = _build_prefix_index(nodes, percent)
    num_tiles = F.ceil(F.count("*") / _NODES_PER_TILE).alias("tiles")
    token_stats_df = entries.groupBy("token").agg(
        F.min("node").alias("leader"),
        F.max("node").alias("last"),
        F.min("size").alias("least_size"),
        num_tiles,
    )
    shared_tokens = StoredRows(token_stats_df.filter("leader < last"))
    entries = entries.join(shared_tokens.rows, "token").filter(
        _passes_positional_filter(F.col("rest"), "least_size", percent)
    )
    return shared_tokens.replaced_by(entries.drop("last", "least_size"))


def _find_node_roots(nodes: DataFrame, percent: int) -> DataFrame:
    """Return each node's ``digest`` and the ``root`` of its connected component."""
    entries = _build_candidate_entries(nodes, percent)
    with scratch_tables() as store:
        leader_pairs_df = store(
            _under_further_orders(
                _assign_balanced_cells(store(_pair_with_leaders(entries.rows))),
                nodes,
                percent,
            )
        )
        initial_roots_df = find_connected_components(
            _verified(leader_pairs_df, nodes, percent)
        )

    entry_roots_df = _with_root(
        _with_root(entries.rows, initial_roots_df, "node", "root"),
        initial_roots_df,
        "leader",
        "leader_root",
    )
    edges = _verify_candidates(
        entries.replaced_by(_cross_component_pairs(entry_roots_df, percent)),
        nodes,
        percent,
    )
    component_edges_df = _with_root(
        _with_root(edges.rows, initial_roots_df, "node", "node"),
        initial_roots_df,
        "other",
        "other",
    )
    final_roots_df = find_connected_components(component_edges_df)
    edges.discard()
    node_roots_df = _with_root(
        nodes.select("node", "digest"), initial_roots_df, "node", "root"
    )
    return _with_root(node_roots_df, final_roots_df, "root", "root").select(
        "digest", "root"
    )


def _build_members_and_nodes(
    docs: DataFrame, width: int, percent: int, block_bytes: int
) -> tuple[DataFrame, StoredRows]:
    """Return each document's set ``digest`` (null if it cannot match) and the distinct sets, most typical first."""
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    schema = (
        f"document {texts.dtypes[0][1]}, size bigint, digest binary, typicality double, "
        "tokens array<bigint>, band_starts array<int>"
    )
    extract_shingles = partial(_hash_shingles, width=width)
    build_sets = partial(_build_ordered_sets, percent=percent)
    shingle_sets = StoredRows(
        with_corpus_counts(texts, extract_shingles, build_sets, schema, block_bytes)
    )

    distinct_sets_df = (
        shingle_sets.rows.dropna(subset="digest")
        .drop("document")
        .dropDuplicates(["digest"])
    )
    sorted_sets_df = distinct_sets_df.orderBy(F.desc("typicality"), "digest")
    nodes = StoredRows(
        sorted_sets_df.withColumn("node", F.monotonically_increasing_id())
    )
    return (
        shingle_sets.replaced_by(
            shingle_sets.rows.select(
                "document", F.col("size").alias("n_shingles"), "digest"
            )
        ).rows,
        nodes,
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> tuple[DataFrame, DataFrame]:
    """Run the full similarity join with the rules of ``group_near_duplicates`` and return edges and memberships.

    Edges (``document``, ``other``) connect the lowest keys of distinct shingle sets. Memberships map each
    ``document`` to the lowest key with an identical set, as ``representative``. The edge count is quadratic in
    the size of a near-duplicate group, so prefer ``group_near_duplicates`` unless the pairs are needed.
    """
    members_df, nodes = _build_members_and_nodes(docs, width, percent, BLOCK_BYTES)
    entries = _build_candidate_entries(nodes.rows, percent)
    singleton_entries_df = entries.rows.withColumns(
        {"root": F.col("node"), "leader_root": F.col("leader")}
    )
    edges_df = _verify_candidates(
        entries.replaced_by(_cross_component_pairs(singleton_entries_df, percent)),
        nodes.rows,
        percent,
    ).rows
    representatives_df = materialize(
        members_df.groupBy("digest").agg(F.min("document").alias("representative"))
    )
    for endpoint in ("node", "other"):
        node_keys_df = (
            nodes.rows.join(representatives_df, "digest")
            .select("node", "representative")
            .toDF(endpoint, f"{endpoint}_key")
        )
        edges_df = edges_df.join(node_keys_df, endpoint)
    endpoint_cols = F.least("node_key", "other_key").alias("document"), F.greatest(
        "node_key", "other_key"
    ).alias("other")
    representative = F.coalesce("representative", "document").alias("representative")
    return edges_df.select(*endpoint_cols), members_df.join(
        representatives_df, "digest", "left"
    ).select("document", representative)


def group_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` percent.

    ASCII letters are lowercased, and a text shorter than ``width`` words is a single shingle. Returns one row per
    input row: its ``document_key``, ``n_shingles``, and the lowest key in its connected component as
    ``representative``.

    Null, empty and blank texts never match; long texts are not truncated. Duplicate rows match like any other
    copies, a shared id alone is not a match, and null ids sort last. Other columns are ignored, and empty
    input produces empty output.
    """
    members_df, nodes = _build_members_and_nodes(docs, width, percent, block_bytes)
    matchable_df = nodes.replaced_by(
        members_df.join(_find_node_roots(nodes.rows, percent), "digest")
    ).rows

    representatives_df = materialize(
        matchable_df.groupBy("root").agg(F.min("document").alias("representative"))
    )
    singletons_df = members_df.filter("digest IS NULL").select(
        "document", "n_shingles", "document"
    )
    return (
        matchable_df.join(representatives_df, "root")
        .select("document", "n_shingles", "representative")
        .union(singletons_df)
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the lowest id in each group from ``group_near_duplicates``, preserving all columns."""
    representatives_df = group_near_duplicates(docs, width, percent).filter(
        "document = representative"
    )
    # Match the join key types exactly, including field nullability, so the join reuses the deduplication shuffle.
    join_key = (
        document_key()
        .cast(representatives_df.schema["document"].dataType)
        .alias("document")
    )
    deduplicated_df = docs.select(join_key, F.struct("*").alias("row")).dropDuplicates(
        ["document"]
    )
    return deduplicated_df.join(representatives_df, "document", "left_semi").select(
        "row.*"
    )
