"""Near-duplicate detection with MinHash LSH, without materializing the pairs in a bucket.

1. Documents with identical shingle sets are linked to the smallest id, which represents the group.
2. Representatives that share a signature band go into the same bucket. Boilerplate produces
   oversized buckets of unrelated documents, which are re-bucketed by their rarest shingles (prefix
   filtering). No edge is lost: under any fixed shingle ordering, two similar sets must share one
   of their first few shingles.
3. Each bucket is split into tiles of bounded size, all of which include the bucket's centre. Within
   a tile, signatures are compared, candidate pairs are verified on the full sets, and a spanning
   forest is emitted. This resolves small buckets and near-identical groups of any size.
4. Members of large buckets that are not connected to the centre are compared with the other tiles.
5. Connected components are computed from the edges by alternating large-star and small-star steps.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.llm.minhash import MinHash
from scrimlake.llm.rare_shingles import Store, build_rare_shingle_buckets
from scrimlake.llm.tasks import annotate
from scrimlake.llm.texts import Texts
from scrimlake.operators.components import connected_components
from scrimlake.operators.joins import broadcast_if_small, join_skewed
from scrimlake.sources import storage

# Buckets with more members are oversized. This is also the number of short documents per tile.
MAX_BUCKET_MEMBERS = 128
# When sizing tiles, a long document counts as one extra member per this many shingles.
_SHINGLES_PER_MEMBER = 8192


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), max_members: int = MAX_BUCKET_MEMBERS
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Two documents are linked if the Jaccard similarity of their full shingle sets is at or above the
    threshold. Each component is identified by its smallest `doc_id`, and that document is kept.

    Null, empty and blank texts have no shingles and are never linked. Texts are compared in full,
    regardless of length. A row with a null id is never linked and is kept with a null component.
    Rows that share an id count as one document, linked through any of its texts. Empty input gives
    empty output, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with storage.scratch_folder(docs.sparkSession) as folder:
        paths = (f"{folder}/{index}" for index in count())

        def checkpoint(df: DataFrame) -> DataFrame:
            return storage.save(df, next(paths))

        schema = "n_shingles bigint, digest binary, bands array<bigint>"
        sketches = checkpoint(
            annotate(texts, schema, partial(_compute_sketches, minhash)).drop("text")
        )
        shingle_counts = storage.materialize(sketches.select("doc_id", "n_shingles"))
        eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        agg_exprs = F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")
        representatives = checkpoint(eligible.groupBy("digest").agg(*agg_exprs))
        exact_matches = join_skewed(
            eligible, representatives.selectExpr("digest", "doc_id AS root"), ["digest"]
        )
        edges = _build_similarity_edges(
            texts, representatives, minhash, max_members, checkpoint
        )
        edges = edges.union(
            exact_matches.select("doc_id", "root").filter("doc_id != root")
        )
        components = connected_components(storage.materialize(edges), "label", "root")
    return _with_component_label(shingle_counts, components).selectExpr(
        "doc_id", "n_shingles", "label AS component_id", "label <=> doc_id AS kept"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, preserving all columns regardless of name.

    Kept rows that share an id are deduplicated to the one whose text sorts first.
    """
    groups = find_near_duplicates(docs, minhash).filter("doc_id IS NOT NULL")
    affected = storage.materialize(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    unaffected = join_skewed(
        docs, broadcast_if_small(affected.select("doc_id")), ["doc_id"], "anti"
    )
    duplicate_ids = broadcast_if_small(affected.filter("kept").select("doc_id"))
    first_row = F.min_by(F.struct("*"), F.struct("text")).alias("row")
    deduped = (
        join_skewed(docs, duplicate_ids, ["doc_id"], "semi")
        .groupBy("doc_id")
        .agg(first_row)
    )
    return docs.limit(0).unionByName(unaffected).unionByName(deduped.select("row.*"))


def _build_similarity_edges(
    texts: DataFrame,
    representatives: DataFrame,
    minhash: MinHash,
    max_members: int,
    checkpoint: Store,
) -> DataFrame:
    """Return edges (`label`, `root`) connecting all similar representatives that share a band."""
    bands = representatives.select("doc_id", F.explode("bands").alias("key"))
    buckets = bands.groupBy("key").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("centre")
    )
    shared = buckets.filter("size > 1").selectExpr(
        "key", "centre", f"size > {max_members} AS crowded"
    )
    # Merge buckets with the same centre to avoid comparing a pair again in every band.
    candidates = checkpoint(join_skewed(bands, shared, ["key"]).drop("key").distinct())

    candidate_texts = join_skewed(
        texts, broadcast_if_small(candidates.select("doc_id")), ["doc_id"], "semi"
    )
    schema = "variant int, size bigint, signature binary, shingles array<bigint>"
    sets = checkpoint(
        annotate(
            candidate_texts.distinct(), schema, partial(_compute_shingle_sets, minhash)
        ).drop("text")
    )

    members = candidates.filter("NOT crowded").select("doc_id", "centre")
    oversized_members = candidates.filter("crowded").select("doc_id")
    if not oversized_members.isEmpty():
        oversized_members = broadcast_if_small(oversized_members)
        sets_to_rebucket = sets.join(oversized_members, "doc_id", "semi")
        rebucketed = build_rare_shingle_buckets(
            sets_to_rebucket, minhash.threshold_percent, checkpoint
        )
        # All pairs of re-bucketed documents are covered, so keep only buckets with another member.
        mixed_buckets = broadcast_if_small(
            members.join(oversized_members, "doc_id", "anti").select("centre")
        )
        remaining = join_skewed(members, mixed_buckets, ["centre"], "semi")
        members = checkpoint(remaining.unionByName(rebucketed).distinct())
    return _find_edges_in_buckets(members, sets, minhash, max_members, checkpoint)


def _find_edges_in_buckets(
    members: DataFrame,
    sets: DataFrame,
    minhash: MinHash,
    tile_size: int,
    checkpoint: Store,
) -> DataFrame:
    """Return edges connecting all similar members (`doc_id`, `centre`) of each bucket."""
    weights = sets.selectExpr(
        "doc_id", f"1 + size div {_SHINGLES_PER_MEMBER} AS weight"
    )
    weighted = members.join(weights, "doc_id")
    tiled = checkpoint(_with_tile_count(weighted, "tiles", F.col("weight"), tile_size))
    is_centre = F.col("doc_id") == F.col("centre")
    assignments = tiled.select(
        "doc_id",
        "centre",
        F.explode(
            F.when(is_centre, _all_tile_ids("tiles")).otherwise(
                F.array(_hash_tile_id("tiles"))
            )
        ).alias("tile"),
        F.col("doc_id").alias("label"),
        F.lit(False).alias("guest"),
    )
    edges = checkpoint(_compare_in_tiles(assignments, sets, minhash))
    multi_tile_members = tiled.filter("tiles > 1")
    if multi_tile_members.isEmpty():
        return edges

    components = connected_components(edges, "label", "root")
    labelled = _with_component_label(multi_tile_members, components)
    centre_labels = (
        labelled.filter(is_centre).selectExpr("centre", "label AS home").distinct()
    )
    flagged = join_skewed(labelled, centre_labels, ["centre"]).withColumn(
        "stray", F.expr("label != home")
    )
    counted = _with_tile_count(
        checkpoint(flagged), "parties", F.expr("if(stray, weight, 0)"), tile_size
    )
    return checkpoint(
        _compare_in_tiles(_assign_unmatched_to_tiles(counted), sets, minhash)
    ).union(components)


def _assign_unmatched_to_tiles(members: DataFrame) -> DataFrame:
    """Pair each batch (`party`) of a bucket's unmatched members with every tile of that bucket."""
    members = members.filter("parties > 0")
    targets = members.withColumns(
        {"at": _hash_tile_id("tiles"), "party": F.explode(_all_tile_ids("parties"))}
    )
    probes = members.withColumns(
        {"at": F.explode(_all_tile_ids("tiles")), "party": _hash_tile_id("parties")}
    )
    assignments = targets.withColumn("guest", F.lit(False)).unionByName(
        probes.filter("stray").withColumn("guest", F.lit(True))
    )
    return assignments.selectExpr(
        "doc_id", "centre", "party * tiles + at AS tile", "label", "guest"
    )


def _with_tile_count(
    members: DataFrame, count_col: str, weight: Column, tile_size: int
) -> DataFrame:
    counts = members.groupBy("centre").agg(
        F.ceil(F.sum(weight) / tile_size).alias(count_col)
    )
    return join_skewed(members, counts, ["centre"])


def _hash_tile_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(count_col))


def _all_tile_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _with_component_label(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each document's component id as `label`, defaulting to its own id if it has no edges."""
    joined = join_skewed(df, components.toDF("doc_id", "label"), ["doc_id"], "left")
    return joined.withColumn("label", F.coalesce("label", "doc_id"))


def _compare_in_tiles(
    assignments: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("guest", "descending"), ("doc_id", "ascending")])
        signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint32)
        edges = minhash.spanning_links(
            tile["label"].to_numpy(),
            signatures.reshape(len(tile), -1),
            tile["shingles"].to_numpy(),
            np.count_nonzero(tile["guest"].to_numpy()),
        )
        labels, roots = np.array(list(edges.items()), np.int64).reshape(-1, 2).T
        return pa.table({"label": labels, "root": roots})

    tiles = join_skewed(assignments, sets.drop("variant", "size"), ["doc_id"]).groupBy(
        "centre", "tile"
    )
    return tiles.applyInArrow(find_tile_edges, "label bigint, root bigint")


def _compute_sketches(minhash: MinHash, texts: Texts) -> tuple:
    sets = minhash.shingle_sets(texts)
    bands = minhash.band_keys(
        np.array([minhash.signature(shingles) for shingles in sets])
    )
    return list(map(len, sets)), list(map(xxhash.xxh3_128_digest, sets)), list(bands)


def _compute_shingle_sets(minhash: MinHash, texts: Texts) -> tuple:
    """Return variants, sizes, signatures and sets. `variant` distinguishes texts sharing an id."""
    sets = minhash.shingle_sets(texts)
    variants = [xxhash.xxh32_intdigest(text) >> 1 for text in texts]
    signatures = [minhash.signature(shingles).tobytes() for shingles in sets]
    return variants, list(map(len, sets)), signatures, sets
