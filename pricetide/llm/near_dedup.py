"""Near-duplicate detection using an inverted index join on MinHash signatures.

Each distinct text is indexed by the (coordinate, value) pairs of its signature, which serve as join
keys. Candidates come from prefix filtering: with keys sorted by ascending frequency, two texts with
enough hash collisions must share a prefix key. Candidates are compared in bounded-size tiles, where
``find_tile_edges`` counts collisions and verifies matches on the full shingle sets. Each tile
returns spanning edges rather than all matching pairs.

A text may have millions of near duplicates, so comparison takes two passes. The first compares each
text with its hub, the most central text in its prefix posting lists. Texts that match the same hub
form a group (the ``crowd`` column) that needs no internal comparisons. The second compares all
remaining texts that share a prefix key. The number of candidates is never capped.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from pricetide.llm.batches import map_texts
from pricetide.llm.components import connected_components
from pricetide.llm.documents import (
    MAX_BROADCAST_BYTES,
    select_id_and_text,
    filter_by_verdicts,
    sanitize_text,
)
from pricetide.llm.minhash import (
    SimilaritySettings,
    find_tile_edges,
    compute_signatures,
)
from pricetide.llm.scratch import Scratch, materialize
from pricetide.llm.skew import with_group_aggregates
from pricetide.operators.joins import broadcast_if_small
from pricetide.runtime import repartition_across_cores

BLOCK_BYTES = 2 * 2**20
BYTES_PER_COORDINATE = 24
MEMBER_COLUMNS = ["crowd", "node", "known_as", "bytes"]
TILE_KEY = ["crowd", "host_block", "guest_block"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every row.

    ``component_id`` is the smallest doc_id in the row's connected component, and ``kept`` is true
    if it equals the row's doc_id. Null texts and texts without words have no shingles or edges.
    ``component_id`` is null only if every id in the component is null. Duplicate rows get the same
    result. There are no false positives; a true edge is missed with probability at most
    ``similarity.miss_rate``.
    """
    return _find_components(docs, similarity, block_bytes).select(
        "doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        col("doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each component, with all its columns unchanged.

    Rows with the same id and text are deduplicated. Rows without words have no edges and are kept.
    """
    components = _find_components(docs, similarity, block_bytes)
    is_kept = col("keeper").eqNullSafe(_dedup_sort_key()).alias("kept")
    verdicts = materialize(components.select("doc_id", "digest", is_kept), "verdicts")
    return filter_by_verdicts(docs, verdicts, _digest(sanitize_text("text")))


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")


def _find_components(
    docs: DataFrame, similarity: SimilaritySettings, block_bytes: int
) -> DataFrame:
    """Return doc_id, digest, n_shingles and keeper (the smallest sort key in the component)."""
    df = select_id_and_text(docs).withColumn("digest", _digest(col("text")))
    with Scratch(docs.sparkSession) as scratch:
        texts = scratch.save(_compute_distinct_signatures(df, similarity))
        members = _find_hubs(scratch.save(_build_prefix_index(texts, similarity)))
        members = scratch.save(members.join(texts.drop("signature"), "node"))
        contents = scratch.save(_fetch_contents(df, texts, members))
        find_edges = partial(_meet, contents, similarity, block_bytes)

        non_hubs = members.filter(col("node") != col("hub.node"))
        hosts = non_hubs.select("hub.node", "node", "node", "bytes")
        hubs = non_hubs.select("hub").distinct().select(*["hub.node"] * 3, "hub.bytes")
        hub_edges = scratch.save(find_edges(hosts=hosts, guests=hubs))
        groups = scratch.save(_split_hub_groups(members, hub_edges))
        other_edges = find_edges(
            hosts=groups.select(MEMBER_COLUMNS), guests=_find_candidate_groups(groups)
        )
        roots = connected_components(
            hub_edges.drop("crowd").union(other_edges.drop("crowd")), scratch
        )

        with_roots = members.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        representatives = with_group_aggregates(
            with_roots, "root", F.min(_dedup_sort_key()).alias("keeper")
        )
        lookup = texts.join(representatives.select("node", "keeper"), "node", "left")
        representative = when(
            col("n_shingles") > 0, coalesce("keeper", _dedup_sort_key())
        )
        lookup = materialize(
            lookup.select("digest", "n_shingles", representative.alias("keeper")),
            "keepers",
        )
    joined = df.join(lookup, "digest")
    return joined.withColumn("keeper", coalesce("keeper", _dedup_sort_key()))


def _compute_distinct_signatures(
    df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return one node per distinct text: digest, min doc_id, n_shingles, signature, tile bytes."""
    minhash = map_texts(
        partial(compute_signatures, similarity),
        "n_shingles long, signature array<long>",
        "text",
    )
    size_bytes = octet_length("text") + BYTES_PER_COORDINATE * similarity.coordinates
    return (
        df.withColumn("signed", minhash.withField("bytes", size_bytes))
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), first("signed").alias("signed"))
        .select(
            monotonically_increasing_id().alias("node"), "digest", "doc_id", "signed.*"
        )
    )


def _build_prefix_index(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return node, weight, bytes and key for each prefix key that also occurs in another text.

    Unique keys sort first and fill the prefix, so most texts produce no rows. ``weight`` is the
    total length of a text's shared posting lists and measures its centrality.
    """
    postings = texts.select("node", "bytes", explode("signature").alias("key"))
    keys_by_frequency = (
        with_group_aggregates(postings, "key", count("*").alias("length"))
        .filter(col("length") > 1)
        .groupBy("node", "bytes")
        .agg(
            F.sum("length").alias("weight"),
            sort_array(collect_list(struct("length", "key")))["key"].alias("keys"),
        )
        .filter(size("keys") >= similarity.min_matches)
    )
    prefix = F.slice("keys", 1, size("keys") - similarity.min_matches + 1)
    return keys_by_frequency.select(
        "node", "weight", "bytes", explode(prefix).alias("key")
    )


def _find_hubs(prefix_index: DataFrame) -> DataFrame:
    """Return node, hub (weight, node and bytes) and keys for texts that share a prefix key."""
    most_central = F.max(struct("weight", "node", "bytes")).alias("hub")
    return (
        with_group_aggregates(
            prefix_index, "key", most_central, count("*").alias("length")
        )
        .filter(col("length") > 1)
        .groupBy("node")
        .agg(F.max("hub").alias("hub"), collect_list("key").alias("keys"))
    )


def _fetch_contents(df: DataFrame, texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return node, text and signature for each member.

    A small member set is broadcast to avoid shuffling the other texts.
    """
    join_key = struct("doc_id", "digest").alias("source")
    member_keys = broadcast_if_small(
        members.select("node", join_key), MAX_BROADCAST_BYTES
    )
    member_texts = (
        df.select("text", join_key)
        .join(member_keys, "source")
        .select("node", "text")
        .distinct()
    )
    return member_texts.join(
        texts.join(member_keys, "node").select("node", "signature"), "node"
    )


def _split_hub_groups(members: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Split each hub's members into two groups by whether they are connected to the hub."""
    linked = hub_edges.select(explode(array("node", "other")).alias("node"), "crowd")
    linked = linked.filter(col("node") != col("crowd")).distinct()
    canonical_node = coalesce("crowd", "node")
    is_linked = (canonical_node == col("hub.node")).alias("joined")
    return members.join(linked, "node", "left").select(
        struct("hub.weight", "hub.node", is_linked).alias("crowd"),
        "node",
        canonical_node.alias("known_as"),
        "bytes",
        "keys",
    )


def _find_candidate_groups(groups: DataFrame) -> DataFrame:
    """Pair each text with every more central group that shares one of its prefix keys.

    A text that is not connected to its hub is also paired with its own group.
    """
    postings = groups.withColumn("key", explode("keys"))
    groups_by_key = postings.select("key", col("crowd").alias("host")).distinct()
    host_group = col("host")
    own_group = col("crowd")
    is_candidate = (host_group > own_group) | (
        (host_group == own_group) & ~own_group["joined"]
    )
    return (
        postings.join(groups_by_key, "key")
        .filter(is_candidate)
        .select("host", *MEMBER_COLUMNS[1:])
        .distinct()
    )


def _meet(
    contents: DataFrame,
    similarity: SimilaritySettings,
    block_bytes: int,
    hosts: DataFrame,
    guests: DataFrame,
) -> DataFrame:
    """Similarity-join ``hosts`` and ``guests`` per group; return edges as node, other and crowd.

    Both sides must match ``MEMBER_COLUMNS`` by position. Each side is split into blocks of about
    ``block_bytes``, and a tile pairs one host block with one guest block.
    """
    members = hosts.toDF(*MEMBER_COLUMNS).withColumn("is_guest", lit(False))
    members = members.union(
        guests.toDF(*MEMBER_COLUMNS).withColumn("is_guest", lit(True))
    )
    is_guest = col("is_guest")
    block_fraction = least(col("bytes") / block_bytes, lit(1))
    sides = {"host_blocks": ~is_guest, "guest_blocks": is_guest}
    block_counts = [
        ceil(F.sum(when(side, block_fraction))).alias(name)
        for name, side in sides.items()
    ]
    n_own_blocks = when(is_guest, col("guest_blocks")).otherwise(col("host_blocks"))
    n_other_blocks = col("host_blocks") + col("guest_blocks") - n_own_blocks
    own_block = pmod(xxhash64("node"), n_own_blocks)
    other_block = col("other_block")
    tiles = (
        with_group_aggregates(members, "crowd", *block_counts)
        .withColumn("other_block", explode(sequence(lit(0), n_other_blocks - 1)))
        .withColumn("host_block", when(is_guest, other_block).otherwise(own_block))
        .withColumn("guest_block", when(is_guest, own_block).otherwise(other_block))
        .join(contents, "node")
        .select(*TILE_KEY, "known_as", "is_guest", "signature", "text")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        edges = find_tile_edges(similarity, tile)
        return edges.append_column("crowd", tile["crowd"][: len(edges)])

    schema = f"node long, other long, crowd {dict(tiles.dtypes)['crowd']}"
    return (
        repartition_across_cores(tiles, *TILE_KEY)
        .groupBy(*TILE_KEY)
        .applyInArrow(compare_tile, schema)
    )
