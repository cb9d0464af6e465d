"""Approximate nearest neighbours by cosine similarity, with cost linear in the number of vectors.

Vectors are sorted along several randomly rotated and shifted Z-order curves, and each is compared with
the others in its curve segment (after Zhang, Li and Jestes, "Efficient parallel kNN joins for large data
in MapReduce", 2012). Neighbours missed on one curve can be found on another. Segments are split by row
count, so unlike hash buckets their size stays bounded however densely the vectors cluster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import divide_by_scalar, l2_norm
from reelwise.operators.arrays import sorted_vectors, to_matrix
from reelwise.operators.keyed import top_per_group
from reelwise.operators.numbering import numbered
from reelwise.operators.ranking import best_matches
from reelwise.operators.sizing import repartition_if_small
from reelwise.sources.scratch import ScratchFolder

# Gives about 90% recall on half a million vectors at rank 10. Add one curve for each further
# fourfold increase in the number of vectors.
DEFAULT_N_CURVES = 7


def unit_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Return ``id`` and L2-normalized ``features``, so dot products are cosine similarities. Drops zero vectors."""
    nonzero = vectors.withColumn("length", l2_norm("features", rank)).filter(
        F.col("length") > 0
    )
    return nonzero.select(
        "id", divide_by_scalar("features", "length", rank).alias("features")
    )


def _to_units(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _curve_places(unit_vectors: np.ndarray, seed: tuple[int, int]) -> pa.Array:
    """Compute Z-order keys for one curve by interleaving each vector's 16-bit coordinates, highest bit first."""
    rng = np.random.default_rng(seed)
    n_vectors, rank = unit_vectors.shape
    rotation, _ = np.linalg.qr(rng.normal(size=(rank, rank)))
    coordinates = (unit_vectors @ rotation + 1 + rng.uniform(0, 1, rank)) / rng.uniform(
        3.01, 6
    )
    bits = np.unpackbits(
        (coordinates * 65536).astype(">u2").view(np.uint8), axis=1
    ).reshape(n_vectors, rank, 16)
    keys = pa.py_buffer(np.packbits(bits.transpose(0, 2, 1)))
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(2 * rank), n_vectors, [None, keys]
    ).cast(pa.binary())


def approximate_neighbours(
    vectors: DataFrame,
    rank: int,
    k: int,
    curves: int = DEFAULT_N_CURVES,
    stretch: int = 1024,
    seed: int = 42,
) -> DataFrame:
    """Return ``k`` neighbours per non-zero vector as ``id``, ``rank``, ``match_id`` and the exact cosine ``score``.

    More ``curves`` or a larger ``stretch`` (the segment size) improve recall at proportional cost. Segments are
    assigned by row number along the whole curve, so the result does not depend on the cluster. The last segment
    absorbs the remainder, so none is undersized.
    """
    vectors = vectors.filter(l2_norm("features", rank) > 0).select(
        "id", F.col("features").cast("array<float>")
    )

    def add_z_order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _to_units(to_matrix(batch["features"]))
            for curve in range(curves):
                labelled = batch.append_column("curve", pa.repeat(curve, len(batch)))
                yield labelled.append_column(
                    "place", _curve_places(unit_vectors, (seed, curve))
                )

    def search(segment: pa.Table) -> pa.Table:
        ids, matrix = sorted_vectors(segment)
        unit_vectors = _to_units(matrix)
        matches = best_matches(
            unit_vectors, ids, unit_vectors, k, banned=(ids, np.arange(len(ids)))
        )
        return pa.table(
            {"id": ids[matches.rows], "match_id": matches.ids, "score": matches.scores}
        )

    schema = "id bigint, features array<float>, curve bigint, place binary"
    # Including the id in the sort key lets identical vectors be split across tasks.
    ordered = (
        repartition_if_small(vectors, "id")
        .mapInArrow(add_z_order_keys, schema)
        .orderBy("curve", "place", "id")
    )
    with numbered(ordered.drop("place"), "number", start=0) as (indexed, n_rows):
        n_vectors = max(1, n_rows // curves)
        segment_id = F.least(
            F.expr(f"number % {n_vectors} div {stretch}"),
            F.lit(max(0, n_vectors // stretch - 1)),
        )
        segments = ScratchFolder(vectors.sparkSession, "stretches").keep(
            indexed.withColumn("number", segment_id)
        )
    matches = segments.groupBy("curve", "number").applyInArrow(
        search, "id bigint, match_id bigint, score double"
    )
    distinct = (
        matches.repartition("id")
        .groupBy("id", "match_id")
        .agg(F.max("score").alias("score"))
    )
    return top_per_group(distinct, ["id"], [F.desc("score"), "match_id"], k).select(
        "id", "rank", "match_id", "score"
    )
