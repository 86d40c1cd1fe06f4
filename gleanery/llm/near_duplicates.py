"""Near-duplicate detection: HyperMinHash LSH generates candidate pairs, which are verified on full shingle sets.

No step enumerates all pairs in a duplicate group or loads a whole group into one task:

1. Texts with identical shingle sets, matched by fingerprint and then verified, are collapsed into one *node*.
2. Nodes with the same values in a band of registers share an LSH *bucket*.
3. Each node is compared with the most central node in each of its buckets, which connects most of a group.
4. A node is pruned from large buckets if too few of its shingles occur outside its component to form another edge.
   This clears the skewed buckets caused by shared boilerplate in linear time.
5. In buckets that still span multiple components, only cross-component pairs are compared, in bounded-size tiles.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.frames import (
    map_slices,
    quoted_columns,
    store_and_clean_shuffle,
    left_join_results,
)
from gleanery.llm.hyperminhash import (
    SKETCH_SCHEMA,
    have_equal_shingles,
    shingle_hashes,
    sketch_texts,
)
from gleanery.llm.tiles import (
    MAX_BANDS,
    MIN_BANDS,
    Likeness,
    confirmed_links,
    promising_rows,
)
from gleanery.operators.components import connected_components
from gleanery.operators.relational import join_null_safe
from gleanery.session import get_shuffle_partitions, materialize_with_cleanup

# Above this many nodes in a bucket, counting their shingles is cheaper than pairwise comparison.
LARGE_BUCKET_SIZE = 32
# Approximate maximum number of nodes and shingles on each side of a tile.
TILE_NODES = 256
TILE_SHINGLES = 1 << 18
COPIES_PER_SALT = 32

_ROW_KEY = ["doc_id", "digest"]


def near_duplicate_groups(
    docs: DataFrame, likeness: Likeness = Likeness(), tile_nodes: int = TILE_NODES
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` per row. Each group's minimum ``doc_id`` is its ID and is kept.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle becomes a
    single shingle. Rows with no words or a null ``doc_id`` match nothing and are kept. Rows that share a ``doc_id``
    are treated as one document, which matches anything that any of its texts matches. Empty input produces an
    empty result.

    There are no false positives. The false negative rate is a few per million for pairs exactly at the threshold,
    and far lower for more similar pairs. ``tile_nodes`` limits the work per task and does not affect the result.
    """
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _compute_groups(docs, likeness, tile_nodes)
    )


def drop_near_duplicates(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, deduplicated on ``doc_id`` and ``text`` by minimum JSON value."""
    duplicates = near_duplicate_groups(docs, likeness).filter("NOT kept")
    retained = docs.join(
        duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    other_columns = F.struct(*quoted_columns(docs.drop("text")))
    deduplicated = retained.groupBy("doc_id", "text").agg(
        F.min_by(other_columns, F.to_json(other_columns)).alias("others")
    )
    return deduplicated.select("others.*", "text").select(*quoted_columns(docs))


def _compute_groups(docs: DataFrame, likeness: Likeness, tile_nodes: int) -> DataFrame:
    sketch = map_slices(
        F.col("text"),
        partial(sketch_texts, shingle_words=likeness.shingle_words),
        SKETCH_SCHEMA,
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("digest"), "text"
    )
    sketches = store_and_clean_shuffle(
        texts.withColumn("sketch", sketch).select(*_ROW_KEY, "sketch.*")
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    fingerprint_matches = _find_fingerprint_duplicates(valid_sketches)
    suspected_duplicates = fingerprint_matches.filter("NOT is_first")
    candidates = _fetch_candidate_texts(
        texts,
        valid_sketches.join(suspected_duplicates, _ROW_KEY, "left_anti"),
        fingerprint_matches,
        likeness,
    )
    exact_duplicates = _verify_exact_duplicates(
        candidates.filter("first IS NOT NULL"), likeness
    )
    if not suspected_duplicates.join(exact_duplicates, _ROW_KEY, "left_anti").isEmpty():
        # Fingerprint collision: suspected duplicates that failed verification must become separate nodes.
        candidates = _fetch_candidate_texts(
            texts,
            valid_sketches.join(exact_duplicates, _ROW_KEY, "left_anti"),
            fingerprint_matches,
            likeness,
        )
    edges = _find_verified_edges(
        candidates.filter("node IS NOT NULL"), likeness, tile_nodes
    ).unionByName(exact_duplicates.selectExpr("doc_id AS src", "dst"))
    labelled = _with_component_labels(
        sketches.select("doc_id", "n_shingles"), edges
    ).withColumnRenamed("label", "component_id")
    return labelled.withColumn("kept", F.expr("doc_id <=> component_id"))


def _find_fingerprint_duplicates(rows: DataFrame) -> DataFrame:
    """Return rows with a duplicate fingerprint, with their group's ``first`` row key and number of join ``salts``."""
    groups = rows.groupBy("fingerprint").agg(
        F.min(F.struct(*_ROW_KEY)).alias("first"), F.count("*").alias("size")
    )
    members = join_null_safe(
        rows, groups.filter("size > 1"), ["fingerprint"]
    ).selectExpr(
        *_ROW_KEY,
        "first",
        "struct(doc_id, digest) = first AS is_first",
        f"size div {COPIES_PER_SALT} + 1 AS salts",
    )
    return store_and_clean_shuffle(members)


def _fetch_candidate_texts(
    texts: DataFrame,
    sketches: DataFrame,
    fingerprint_matches: DataFrame,
    likeness: Likeness,
) -> DataFrame:
    """Fetch the texts for ``fingerprint_matches`` and for nodes that share LSH buckets, in a single join."""
    distinct_sketches = sketches.drop("fingerprint").distinct()
    nodes = store_and_clean_shuffle(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id())
    )
    candidates = store_and_clean_shuffle(
        nodes.join(_assign_lsh_buckets(nodes, likeness), "node").join(
            fingerprint_matches.distinct(), _ROW_KEY, "full"
        )
    )
    return store_and_clean_shuffle(
        texts.join(candidates, _ROW_KEY).dropDuplicates(_ROW_KEY)
    )


def _verify_exact_duplicates(members: DataFrame, likeness: Likeness) -> DataFrame:
    """Return the members whose shingle set equals that of ``dst``, the first document in their fingerprint group."""

    @F.arrow_udf("boolean")
    def shingles_equal(texts: pa.Array, first_texts: pa.Array) -> pa.Array:
        return have_equal_shingles(texts, first_texts, likeness.shingle_words)

    explode_salts = "explode(sequence(0L, salts - 1)) AS salt"
    representatives = members.filter("is_first").selectExpr(
        "first", "text AS first_text", explode_salts
    )
    suspected_duplicates = members.filter("NOT is_first").withColumn(
        "salt", F.pmod(F.xxhash64(*_ROW_KEY), "salts")
    )
    # Null out identical texts to avoid serializing them to the Python worker.
    text, first_text = (
        F.when(F.expr("text != first_text"), F.col(name))
        for name in ("text", "first_text")
    )
    verified = suspected_duplicates.join(representatives, ["first", "salt"]).filter(
        shingles_equal.asNondeterministic()(text, first_text)
    )
    return store_and_clean_shuffle(
        verified.selectExpr(*_ROW_KEY, "first.doc_id AS dst")
    )


def _find_verified_edges(
    candidates: DataFrame, likeness: Likeness, tile_nodes: int
) -> DataFrame:
    """Return verified ``(src, dst)`` edges that give the same connected components as the full edge set."""

    def verify_tiles(tiles: DataFrame, rows: DataFrame) -> DataFrame:
        return _apply_per_tile(
            tiles,
            rows,
            partial(confirmed_links, likeness=likeness),
            "src bigint, dst bigint",
        )

    sketch_columns = ["node", "n_shingles", "registers", "label"]
    # Use a decimal so that weight sums are deterministic regardless of row order.
    weight = F.expr(
        f"cast(greatest(n_shingles / {TILE_SHINGLES}, 1 / {tile_nodes}) as decimal(14,8))"
    )
    singletons = candidates.withColumns({"label": F.col("doc_id"), "weight": weight})
    star_edges = verify_tiles(
        _assign_tiles(_build_star_members(singletons)),
        singletons.select(*sketch_columns, "text"),
    )

    labelled = store_and_clean_shuffle(
        _with_component_labels(singletons.drop("text"), star_edges)
    )
    texts = candidates.select("node", "text")
    tiles = _assign_tiles(
        _prune_unlinkable_members(_multi_component_members(labelled), texts, likeness)
    )
    filtered_tiles = _apply_per_tile(
        tiles,
        labelled.select(*sketch_columns),
        partial(promising_rows, likeness=likeness),
    )
    return star_edges.unionByName(verify_tiles(filtered_tiles, texts))


def _assign_lsh_buckets(nodes: DataFrame, likeness: Likeness) -> DataFrame:
    """Return ``buckets`` and ``centrality`` (total size of all shared buckets) for nodes that share enough bands.

    Each node skips its largest buckets. Two nodes that share ``MIN_BANDS`` buckets are both assigned to the smallest
    of them, so no candidate pair is lost. The low bits of a bucket ID hold its band index.
    """
    num_bands, rows_per_band = likeness.banding
    bucket_exprs = [
        f"xxhash64(substring(registers, {2 * rows_per_band * band + 1}, {2 * rows_per_band})) & -{MAX_BANDS} | {band}"
        for band in range(num_bands)
    ]
    node_buckets = nodes.selectExpr(
        "node", f"explode(array({', '.join(bucket_exprs)})) AS bucket"
    )
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        join_null_safe(node_buckets, shared_buckets, ["bucket"])
        .groupBy("node")
        .agg(
            F.expr("sort_array(collect_list(struct(size, bucket)), false) AS own"),
            F.sum("size").alias("centrality"),
        )
        .filter(F.size("own") >= MIN_BANDS)
        .selectExpr(
            "node",
            "centrality",
            f"slice(own.bucket, {MIN_BANDS}, {num_bands}) AS buckets",
        )
    )


def _build_star_members(candidates: DataFrame) -> DataFrame:
    """Build ``_assign_tiles`` input, grouping nodes by each bucket's most central node, flagged ``is_outsider``."""
    members = candidates.selectExpr(
        "node",
        "weight",
        "n_shingles AS outward",
        "centrality",
        "explode(buckets) bucket",
    )
    centres = members.groupBy("bucket").agg(
        F.expr("max_by(node, struct(centrality, node)) AS centre")
    )
    star_members = join_null_safe(members, centres, ["bucket"]).selectExpr(
        "centre AS bucket", "node", "weight", "outward"
    )
    return store_and_clean_shuffle(
        star_members.distinct().selectExpr(
            "*", "node = bucket AS is_outsider", "0L AS earlier_bands"
        )
    )


def _multi_component_members(labelled: DataFrame) -> DataFrame:
    """Return members of multi-component buckets. ``is_outsider`` flags those outside the bucket's largest component."""
    band_mask = f"aggregate(buckets, 0L, (bits, bucket) -> bits | shiftleft(1L, int(bucket & {MAX_BANDS - 1}))) AS bands"
    members = labelled.selectExpr("*", band_mask).withColumn(
        "bucket", F.explode("buckets")
    )
    multi_component_buckets = (
        members.groupBy("bucket", "label")
        .agg(F.expr("count(*) AS nodes"), F.expr("min(n_shingles) AS smallest"))
        .groupBy("bucket")
        .agg(
            *map(
                F.expr,
                [
                    "max(struct(nodes, label)) AS main",
                    "sum(nodes) AS size",
                    "min(smallest) AS smallest",
                ],
            )
        )
        # Skip two-node buckets: one node was the star centre, so the pair has already been compared.
        .filter("size > greatest(main.nodes, 2)")
    )
    return store_and_clean_shuffle(
        join_null_safe(members, multi_component_buckets, ["bucket"]).selectExpr(
            *["bucket", "node", "weight", "label", "n_shingles", "smallest"],
            "label != main.label AS is_outsider",
            f"bands & ~shiftleft(-1L, int(bucket & {MAX_BANDS - 1})) AS earlier_bands",
            f"size > {LARGE_BUCKET_SIZE} AS is_crowded",
        )
    )


def _prune_unlinkable_members(
    members: DataFrame, texts: DataFrame, likeness: Likeness
) -> DataFrame:
    """Keep members that could match another component, adding ``outward``, an upper bound on the shingles shared."""
    large_bucket_nodes = members.filter("is_crowded").select("node", "label")
    if large_bucket_nodes.isEmpty():
        return members.withColumn("outward", F.col("n_shingles"))
    hashes = map_slices(
        F.col("text"),
        partial(shingle_hashes, shingle_words=likeness.shingle_words),
        "array<bigint>",
    )
    large_bucket_nodes = large_bucket_nodes.groupBy("node").agg(
        F.min("label").alias("label")
    )
    shingle_sets = store_and_clean_shuffle(
        texts.join(large_bucket_nodes, "node").select(
            "node", "label", hashes.alias("set")
        )
    )
    shingles = shingle_sets.selectExpr("node", "label", "explode(set) AS shingle")
    exclusive_shingles = (
        shingles.groupBy("shingle")
        .agg(F.expr("min(label) = max(label) AS is_private"))
        .filter("is_private")
    )
    exclusive_counts = (
        join_null_safe(
            shingles, exclusive_shingles.select("shingle"), ["shingle"], "left_semi"
        )
        .groupBy("node")
        .count()
    )
    return store_and_clean_shuffle(
        members.join(exclusive_counts, "node", "left")
        .withColumn(
            "outward", F.expr("n_shingles - if(is_crowded, coalesce(count, 0), 0)")
        )
        .filter(
            f"100 * outward >= {likeness.min_percent} * (n_shingles + greatest(smallest - outward, 0))"
        )
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Split buckets into parts with a total ``weight`` of about 1, and replicate each member to its part's tiles.

    Members flagged ``is_outsider`` go to a bucket's first (outer) parts, and the rest go to its inner parts. Each
    outer part forms a tile with itself and with every later part.
    """
    part_counts = members.groupBy("bucket").agg(
        F.expr("int(ceil(sum(if(is_outsider, weight, 0)))) AS outer_parts"),
        F.expr("int(ceil(sum(if(is_outsider, 0, weight)))) AS inner_parts"),
    )
    part_expr = "if(is_outsider, pmod(hash(node), outer_parts), outer_parts + pmod(hash(node), inner_parts)) AS part"
    partner_expr = "explode(sequence(0, outer_parts + if(is_outsider, inner_parts, 0) - 1)) AS partner"
    return store_and_clean_shuffle(
        join_null_safe(members, part_counts.filter("outer_parts > 0"), ["bucket"])
        .selectExpr(
            "bucket",
            "node",
            "weight",
            "outward",
            "earlier_bands",
            part_expr,
            partner_expr,
        )
        .selectExpr(
            "* EXCEPT (bucket)",
            "xxhash64(bucket, least(part, partner), greatest(part, partner)) AS tile",
        )
    )


def _apply_per_tile(
    tiles: DataFrame,
    nodes: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str | None = None,
) -> DataFrame:
    """Join materialized ``tiles`` to ``nodes``, apply ``compare`` to small tile batches, and materialize the result."""

    def compare_group(rows: pa.Table) -> pa.Table:
        return compare(rows.drop_columns("group"))

    num_partitions = get_shuffle_partitions(tiles)
    joined = join_null_safe(tiles, nodes, ["node"])
    num_groups = num_partitions * (
        1 + int(tiles.agg(F.sum("weight")).first()[0] or 0) // (2 * num_partitions)
    )
    partitioned = joined.withColumn(
        "group", F.pmod("tile", F.lit(num_groups)).cast("int")
    ).repartitionById(num_partitions, "group")
    return store_and_clean_shuffle(
        partitioned.groupBy("group").applyInArrow(
            compare_group, schema or joined.schema
        )
    )


def _with_component_labels(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``label``, the minimum ``doc_id`` in each row's connected component."""
    components = connected_components(edges).selectExpr(
        "vertex AS doc_id", "component AS label"
    )
    labelled = left_join_results(rows, components, {"doc_id": F.col("doc_id")})
    return labelled.withColumn("label", F.coalesce("label", "doc_id"))
