"""Weighted MinHash signatures using consistent weighted sampling (Ioffe, ICDM 2010), in pure Spark SQL.

Each text is a bag of terms weighted by term frequency. The probability that two signatures match at a given position
equals the generalized Jaccard similarity of the bags: the sum of minimum weights divided by the sum of maximum weights.
"""

from collections.abc import Sequence
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.columns import bind, constant_array, indexes, sanitize_text, words

# Number of sample columns per band. With one row per sample, group lookups would dominate the runtime,
# and one column per sample would exceed Spark's codegen size limit.
_BAND_SIZE = 16


def signatures(
    docs: DataFrame,
    passthrough_columns: Sequence[str] = ("doc_id",),
    n_samples: int = 64,
    term_words: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``passthrough_columns`` and a ``signature`` of ``n_samples`` integers for each row.

    Terms are shingles of ``term_words`` lowercased words. A shorter text forms a single term, so null, empty and
    blank texts share a signature, as do identical texts. Duplicate rows are preserved. Terms are counted per row and
    sampled map-side, so only the selected samples are shuffled, regardless of document length. No shuffle is needed
    if the input is partitioned by a passthrough column.
    """
    text = sanitize_text()
    column_names = [name for name in passthrough_columns if name.lower() != "signature"]
    aliases = [f"carried_{i}" for i in range(len(column_names))]
    doc_keys = [*aliases, "text_hash"]
    bags = docs.select(
        *column_names, F.xxhash64(text), _weighted_terms(text, term_words)
    ).toDF(*doc_keys, "bag")
    terms = bags.select(*doc_keys, F.posexplode_outer("bag"))
    banded = terms.withColumn(
        "band", F.explode(constant_array(range(0, n_samples, _BAND_SIZE), "int"))
    )
    rehashed = banded.withColumns(
        {"term": F.xxhash64("col.term", "band"), "weight": F.col("col.weight")}
    )

    rng = Random(seed)
    band_samples = F.array(
        *(F.expr(f"hash(max({_build_priority_sql(rng)}))") for _ in range(_BAND_SIZE))
    ).alias("winners")
    bands = rehashed.groupBy(*doc_keys, "band").agg(
        band_samples, F.count_if(F.col("pos") == 0).alias("n_rows")
    )
    ordered_samples = F.flatten(
        F.sort_array(F.collect_list(F.struct("band", "winners")))["winners"]
    )
    signatures = bands.groupBy(*doc_keys).agg(
        F.slice(ordered_samples, 1, n_samples).alias("signature"),
        F.max("n_rows").cast("int").alias("n_rows"),
    )
    return signatures.select(
        *aliases, F.explode(F.array_repeat("signature", "n_rows"))
    ).toDF(*column_names, "signature")


def similarity(signature: Column, other: Column) -> Column:
    """Return the fraction of matching signature positions, an unbiased estimate of the texts' similarity."""
    return F.size(
        F.array_remove(F.zip_with(signature, other, lambda a, b: a == b), False)
    ) / F.size(signature)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a string with eight lowercase hex digits per sample."""
    return F.array_join(
        F.transform(signature, lambda sample: F.format_string("%08x", sample)), ""
    )


def _weighted_terms(text: Column, term_words: int) -> Column:
    """Return each distinct ``term`` hash and its frequency as ``weight`` by run-length encoding the sorted hashes."""

    def hash_shingles(words: Column) -> Column:
        start_indices = indexes(F.greatest(F.size(words) - term_words + 1, F.lit(1)))
        return F.transform(
            start_indices,
            lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(term_words))),
        )

    def run_length_encode(terms: Column) -> Column:
        def encode_runs(run_ends: Column) -> Column:
            def encode_run(run_end: Column, run_index: Column) -> Column:
                run_length = run_end - F.coalesce(
                    F.get(run_ends, run_index - 1), F.lit(-1)
                )
                return F.struct(
                    terms[run_end].alias("term"), run_length.alias("weight")
                )

            return F.transform(run_ends, encode_run)

        return bind(
            F.filter(
                indexes(F.size(terms)),
                lambda i: ~terms[i].eqNullSafe(F.get(terms, i + 1)),
            ),
            encode_runs,
        )

    return bind(
        F.sort_array(bind(words(F.lower(text)), hash_shingles)), run_length_encode
    )


def _build_priority_sql(rng: Random) -> str:
    """Build the SQL for a term's priority in one sample. The maximum priority identifies the sampled (term, t) pair.

    The algorithm draws r and c from Gamma(2, 1) and b from U(0, 1), sets t = floor(ln(weight) / r + b), and selects
    the minimum a = c / exp(r (t - b + 1)). Here the draws are derived from three uniform hashes u, v and w of the term:

        c = -ln(u v),    r = -ln(s w),    b = -ln(w) / r,    where s = -ln(u) / c is uniform and independent of c.

    Then exp(-a) = u ^ exp(-r t). For weight 1, by far the most common case, t is 0 and no logarithm is needed.
    """
    u, v, w = (
        f"(xxhash64(term ^ {rng.getrandbits(63)}L) * {2.0**-64}D + 0.5D)"
        for _ in range(3)
    )
    r = f"(-ln(ln({u}) / ln({u} * {v}) * {w}))"
    t = f"floor(ln(weight / {w}) / {r})"
    return f"IF(weight = 1, {u}, pow({u}, exp(-{r} * {t})))"
