"""Group near-duplicate documents using an inverted index over MinHash signature coordinates.

1. Collapse documents with identical shingle sets into one *node*, so exact duplicates add no work.
2. Index each node by its (coordinate, value) *tokens* and count the entries in each posting list.
3. Apply prefix filtering: two signatures that share t of k tokens must share one among the
   k - t + 1 rarest of each, their *prefixes*. This prunes most nodes, as boilerplate sorts last.
4. Merge overlapping prefix posting lists into candidate *groups*, so a node's shingle set is
   shuffled about once instead of once per list. Tasks count collisions and verify edges against
   the full sets.
5. Split groups too large for one task into blocks, replicating the most typical node (the *anchor*)
   to each. Nodes connected to the anchor need not be compared with each other, and nodes with too
   many unique shingles cannot match at all. Only the few remaining *unanchored* nodes are compared
   with every block of the group.

Tasks emit only spanning edges, never all pairs, and the connected components are preserved.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.components import connected_components
from wearline.llm.frames import filter_by_keys, unique_column_name, with_struct_fields
from wearline.llm.minhash import (
    SKETCH_SCHEMA,
    SKETCH_WITH_SHINGLES_SCHEMA,
    MinHash,
    Tile,
)
from wearline.llm.tasks import map_texts
from wearline.operators.skew import lookup_join, sparse_lookup_join
from wearline.runtime import get_shuffle_partitions, materialize_as_parquet

# Maximum number of shingles and signature values per block. A task holds two blocks (about 100 MB).
BLOCK_SIZE = 2**19
# Blocks are also capped at the mean size per shuffle partition. This is the floor for that cap.
_SMALL_BLOCK = 2**14


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each input row.

    ``component_id`` is the smallest doc_id in the connected component, or null if all its ids are
    null. ``kept`` is true when doc_id equals it. Texts that are null or have no words match nothing.
    Matching uses only the text, so rows with null or duplicate ids each produce an output row.
    Other columns are ignored.
    """
    grouped = _assign_representatives(docs, minhash, block_size)
    doc_id = F.col("row.doc_id")
    component_id = F.col("keeper.doc_id")
    return grouped.select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``near_duplicate_groups`` group.

    Null ids sort last, and ties are broken by a hash of the text. Rows with the same id and text
    are deduplicated to one. Texts without words belong to no group and are retained.
    """
    row_counts = (
        _assign_representatives(docs, minhash, block_size)
        .groupBy("row", "keeper")
        .count()
    )
    is_representative = F.col("row") == F.col("keeper")
    affected_keys = row_counts.filter(~is_representative | (F.col("count") > 1))
    affected_keys = materialize_as_parquet(
        affected_keys.select("row", is_representative.alias("repeated"))
    )
    unaffected_docs = filter_by_keys(
        docs, _row_key(), affected_keys.select("row"), "left_anti"
    )
    duplicate_keys = affected_keys.filter("repeated").select("row")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    record = F.struct("*")
    record_col = unique_column_name(docs, "_whole")
    duplicates = filter_by_keys(docs, _row_key(), duplicate_keys).select(
        _row_key(), record.alias(record_col)
    )
    deduplicated = duplicates.groupBy("row").agg(
        F.min_by(record_col, F.xxhash64(F.to_json(record_col))).alias(record_col)
    )
    return unaffected_docs.union(deduplicated.select(f"{record_col}.*"))


def _row_key() -> Column:
    """Build a row key that tolerates null or duplicate ids and sorts the preferred row first."""
    id_is_null = F.col("doc_id").isNull().alias("no_id")
    return F.struct(id_is_null, "doc_id", F.xxhash64("text").alias("text_hash")).alias(
        "row"
    )


def _assign_representatives(
    docs: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return (row, n_shingles, keeper), mapping each row key to the smallest key in its group."""
    texts = docs.select(_row_key(), "text")
    sketch = map_texts(F.col("text"), minhash.sketch, SKETCH_SCHEMA)
    sketches = materialize_as_parquet(with_struct_fields(texts, sketch).drop("text"))
    nodes = materialize_as_parquet(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("row").alias("row"),
            F.count("*").alias("n_rows"),
            F.first("signature").alias("signature"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _with_shingle_sets(
        _assign_candidate_groups(_build_prefixes(nodes, minhash)), nodes, texts, minhash
    )
    roots = connected_components(_find_duplicate_edges(members, minhash, block_size))

    node_roots = materialize_as_parquet(
        nodes.join(roots, "node", "left").select(
            "fingerprint", "row", "n_rows", F.coalesce("root", "node").alias("root")
        )
    )
    components = node_roots.groupBy("root").agg(
        F.min("row").alias("keeper"), F.sum("n_rows").alias("n")
    )
    representatives = lookup_join(
        node_roots,
        materialize_as_parquet(components.filter("n > 1").drop("n")),
        ["root"],
    )
    representatives = materialize_as_parquet(
        representatives.select("fingerprint", "keeper")
    )
    joined = lookup_join(
        sketches.drop("signature"), representatives, ["fingerprint"], "left"
    )
    return joined.select(
        "row", "n_shingles", F.coalesce("keeper", "row").alias("keeper")
    )


def _build_prefixes(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the shared prefix ``tokens`` of each node that could have a match.

    ``home`` is the smallest node id in those posting lists. ``typicality`` is high when none of a
    node's lists is short. Each list adds at most 1, so boilerplate can't outweigh a node's edits.
    """
    token = minhash.token(F.col("col"), F.col("pos"))
    postings = nodes.select("node", F.posexplode("signature")).select(
        "node", token.alias("token")
    )
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("length"), F.min("node").alias("head")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("length", "token", "head")))
    # Unique tokens are absent from "shared" but still occupy the first positions of the prefix.
    prefix = F.slice("shared", 1, F.size("shared") - minhash.min_matches + 1)
    return materialize_as_parquet(
        sparse_lookup_join(
            postings,
            materialize_as_parquet(token_stats.filter("length > 1")),
            ["token"],
        )
        .groupBy("node")
        .agg(
            rarest_first.alias("shared"),
            F.sum(1 - 1 / F.col("length")).alias("typicality"),
        )
        .filter(F.size("shared") >= minhash.min_matches)
        .select(
            "node",
            "typicality",
            prefix["token"].alias("tokens"),
            F.array_min(prefix["head"]).alias("home"),
        )
    )


def _assign_candidate_groups(prefixes: DataFrame) -> DataFrame:
    """Return (group, node, typicality), grouping whole posting lists by their minimum ``home``."""
    postings = prefixes.select(
        "node", "typicality", "home", F.explode("tokens").alias("token")
    )
    token_groups = postings.groupBy("token").agg(
        F.min("home").alias("group"), F.count("*").alias("n")
    )
    return materialize_as_parquet(
        lookup_join(
            postings,
            materialize_as_parquet(token_groups.filter("n > 1").drop("n")),
            ["token"],
        )
        .select("group", "node", "typicality")
        .distinct()
    )


def _with_shingle_sets(
    candidates: DataFrame, nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute full shingle sets for the candidates, which is cheaper than storing every set."""
    members = materialize_as_parquet(
        candidates.join(nodes.select("node", "row"), "node")
    )
    sketch = map_texts(
        F.col("text"),
        lambda chunk: minhash.sketch(chunk, True),
        SKETCH_WITH_SHINGLES_SCHEMA,
    )
    member_texts = filter_by_keys(
        texts, F.col("row"), members.select("row")
    ).dropDuplicates(["row"])
    return materialize_as_parquet(
        with_struct_fields(members.join(member_texts, "row"), sketch).select(
            "group",
            "node",
            "typicality",
            "n_shingles",
            (F.col("n_shingles") + minhash.coordinates).alias("size"),
            "signature",
            "shingles",
        )
    )


def _find_duplicate_edges(
    members: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return (node, root) edges with the same connectivity as all matches within the groups."""
    [(total_size,)] = members.agg(F.zeroifnull(F.sum("size"))).collect()
    size_per_partition = total_size // get_shuffle_partitions(members.sparkSession)
    block_size = min(block_size, max(size_per_partition, _SMALL_BLOCK))
    standalone_groups = materialize_as_parquet(
        members.groupBy("group")
        .agg(
            F.sum("size").alias("total"),
            F.ceil(F.sum("size") / block_size).alias("n_blocks"),
            F.max_by("node", F.struct("typicality", "node")).alias("anchor"),
        )
        .filter(F.col("total") > min(block_size, _SMALL_BLOCK))
        .drop("total")
    )
    multi_block_groups = standalone_groups.filter("n_blocks > 1")
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    is_anchor = F.col("node").eqNullSafe(F.col("anchor"))
    all_block_ids = F.sequence(F.lit(0), n_blocks - 1)
    block_ids = F.when(is_anchor, all_block_ids).otherwise(
        F.array(_hash_bucket(n_blocks))
    )
    tiles = lookup_join(members, standalone_groups, ["group"], "left").withColumns(
        {"tile": F.explode(block_ids), "passive": is_anchor, "anchored": is_anchor}
    )
    # Most groups have two nodes, so they share tiles. Negative ids avoid collisions with group ids.
    bucket_id = -1 - F.pmod(F.xxhash64("group"), F.lit(total_size // _SMALL_BLOCK + 1))
    group_key = F.when(F.col("n_blocks").isNull(), bucket_id).otherwise(F.col("group"))
    local_edges = materialize_as_parquet(_connect_tiles(tiles, group_key, minhash))
    if multi_block_groups.isEmpty():
        return local_edges.select("node", "root")
    anchor_flags = lookup_join(
        local_edges, multi_block_groups.select("group"), ["group"]
    ).select("group", "node", "anchored")
    candidates = _prune_candidates(
        materialize_as_parquet(
            members.join(anchor_flags.distinct(), ["group", "node"])
        ),
        minhash.percent,
    )
    cross_block_edges = _connect_tiles(
        _across_blocks(candidates, block_size), F.col("group"), minhash
    )
    return local_edges.union(cross_block_edges).select("node", "root")


def _prune_candidates(members: DataFrame, percent: int) -> DataFrame:
    """Drop members that cannot match any other member of their group.

    Only non-unique shingles can be in an intersection, so their count gives an upper bound on the
    size of a matching set (``reach``). Two members match only if each is within the other's bound.
    """
    unique_counts = (
        members.select("group", "node", F.explode("shingles").alias("shingle"))
        .groupBy("group", "shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("group", "node")
        .agg(F.count("*").alias("n_unique"))
    )
    length = F.col("n_shingles")
    max_overlap = length - F.zeroifnull("n_unique")
    max_match_length = (
        F.call_function("div", max_overlap * (100 + percent), F.lit(percent)) - length
    )
    bounds = materialize_as_parquet(
        members.join(unique_counts, ["group", "node"], "left").select(
            "group", "node", length.alias("length"), max_match_length.alias("reach")
        )
    )
    # For each group and bound, find the largest bound among members whose length is within it.
    member_bounds = bounds.select(
        "group", F.col("length").alias("size"), F.col("reach").alias("offer")
    )
    by_size = member_bounds.union(bounds.select("group", "reach", F.lit(None))).groupBy(
        "group", "size"
    )
    running_max = F.max(F.max("offer")).over(
        Window.partitionBy("group").orderBy("size")
    )
    max_bounds = materialize_as_parquet(
        by_size.agg(running_max.alias("best_offer")).withColumnRenamed("size", "reach")
    )
    candidates = lookup_join(bounds, max_bounds, ["group", "reach"]).filter(
        "best_offer >= length"
    )
    return members.join(
        materialize_as_parquet(candidates.select("group", "node")), ["group", "node"]
    )


def _across_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that pair each block of unanchored nodes with every block in its group."""
    anchored, size = F.col("anchored"), F.col("size")
    block_counts = materialize_as_parquet(
        members.groupBy("group")
        .agg(
            F.ceil(F.sum(F.when(~anchored, size)) / block_size).alias("n_stray"),
            F.ceil(F.sum(F.when(anchored, size).otherwise(0)) / block_size).alias(
                "n_anchored"
            ),
        )
        .filter("n_stray > 0")
    )
    # Unanchored blocks are numbered first. The higher-numbered block in a tile is only probed.
    n_unanchored = F.col("n_stray")
    block = F.col("block")
    other_block = F.col("other")
    assigned_block = F.when(
        anchored, n_unanchored + _hash_bucket(F.col("n_anchored"))
    ).otherwise(_hash_bucket(n_unanchored))
    n_pairs = F.when(anchored, n_unanchored).otherwise(
        n_unanchored + F.col("n_anchored")
    )
    tile_id = F.shiftleft(F.least(block, other_block), 32) + F.greatest(
        block, other_block
    )
    return (
        lookup_join(members, block_counts, ["group"])
        .withColumns(
            {
                "block": assigned_block,
                "other": F.explode(F.sequence(F.lit(0), n_pairs - 1)),
            }
        )
        .withColumns({"tile": tile_id, "passive": block > other_block})
    )


def _hash_bucket(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _connect_tiles(tiles: DataFrame, group_key: Column, minhash: MinHash) -> DataFrame:
    """Compute each row's local ``root`` and updated ``anchored`` flag per (``group_key``, tile)."""

    def connect_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by([("passive", "descending"), ("typicality", "descending")])
        n_passive, n_anchored = (
            table[flag].to_numpy().sum() for flag in ("passive", "anchored")
        )
        labels = Tile(table, minhash).connect(n_passive, n_anchored)
        nodes = table["node"].to_numpy()
        min_nodes = np.full(len(table), nodes.max())
        np.minimum.at(min_nodes, labels, nodes)
        anchored = (labels == labels[0]) & (n_anchored > 0)
        columns = [table["group"], nodes, min_nodes[labels], anchored]
        return pa.table(columns, ["group", "node", "root", "anchored"])

    input_cols = [
        "group",
        "node",
        "typicality",
        "passive",
        "anchored",
        "signature",
        "shingles",
    ]
    by_tile = tiles.select(group_key.alias("owner"), "tile", *input_cols).groupBy(
        "owner", "tile"
    )
    return by_tile.applyInArrow(
        connect_tile, "group long, node long, root long, anchored boolean"
    )
