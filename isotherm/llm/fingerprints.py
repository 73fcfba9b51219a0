"""Weighted MinHash fingerprints by consistent weighted sampling (Ioffe 2010), using only Spark built-ins.

For each sample and term, a hash gives r and c from Gamma(2, 1) and a uniform beta. A term of weight S
has the level t = floor(ln S / r + beta) and the key c / exp(r (t - beta + 1)). The sample is the term
with the minimum key, together with its level. Two documents match on a sample with a probability equal to
their generalized Jaccard similarity: the sum of per-term minimum weights over the sum of maximum weights.

Spark's logarithm is slow, so the gamma variates come from quantile lookup tables and keys are compared in
log space. Only the long tail of r, which determines the samples of long documents, is computed directly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.frames import whole_text
from isotherm.schema import SEED

NUM_SAMPLES = 64

# Each sample is stored as four hex digits, so different samples collide with probability 1 in 65,536.
_HEX_DIGITS_PER_SAMPLE = 4
_SAMPLE_BITS = 4 * _HEX_DIGITS_PER_SAMPLE

# A document's minimum key is exponentially distributed, with its total weight as the rate. It exceeds this
# multiple of its mean less than once in a million samples, so larger keys can be pruned.
_LOG_KEY_LIMIT = 14.0

# The 64 bits of each draw are split into two uniforms for r, the quantile of c, and beta.
_UNIFORM_BITS = 20
_TABLE_BITS = 10
_BETA_BITS = 14
_TAIL_FRACTION = 1 / 64

# Draws are hashed in blocks of this size. Hashing all at once makes the generated method too long to JIT-compile.
_SAMPLES_PER_BLOCK = 8


def damped(count: Column) -> Column:
    """Return the sublinear term frequency, 1 + ln(count), so that stop words don't dominate."""
    return 1 + F.when(count > 1, F.log(count)).otherwise(0.0)


def fingerprint_texts(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    weight: Callable[[Column], Column] = damped,
    samples: int = NUM_SAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint`` of each document, using its lowercased words as terms.

    ``weight`` maps a word's count to its weight. Words are counted within each row, so only completed
    fingerprints are shuffled. Null texts and texts without words get an all-zero fingerprint. For
    other edge cases, see :func:`fingerprint_terms`.
    """
    words = F.regexp_extract_all(F.lower(whole_text()), F.lit(r"\S+"), 0)
    hashes = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
    run_ends = "filter(sequence(0, size(hashes)), i -> i > 0 and not hashes[i - 1] <=> get(hashes, i))"

    def to_weighted_term(end: Column, index: Column) -> Column:
        count = end - F.coalesce(F.get("ends", index - 1), F.lit(0))
        return F.struct(
            F.get("hashes", end - 1).alias("term"),
            weight(count).cast("double").alias("weight"),
        )

    terms_df = (
        docs.select(*_numbered(keys), hashes.alias("hashes"))
        .withColumn("ends", F.expr(run_ends))
        .withColumn("terms", F.transform("ends", to_weighted_term))
    )
    return _weighted_minhash(terms_df, keys, samples, seed)


def fingerprint_terms(
    df: DataFrame, keys: Sequence[str], samples: int = NUM_SAMPLES, seed: int = SEED
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint`` of each row, given a ``terms`` array of (term, weight) structs.

    Terms without a finite positive weight are ignored, and a row without terms gets an all-zero
    fingerprint. Rows with identical keys and terms are deduplicated; null keys are kept. Other columns
    are ignored, and empty input gives empty output.
    """
    valid_terms = F.expr(
        "filter(terms, entry -> entry.weight > 0 and entry.weight < double('inf'))"
    )
    return _weighted_minhash(
        df.select(*_numbered(keys), valid_terms.alias("terms")), keys, samples, seed
    )


def estimate_similarity(first: Column, second: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of samples on which two fingerprints match."""
    left, right = (
        F.regexp_extract_all(col, F.lit(f".{{{_HEX_DIGITS_PER_SAMPLE}}}"), 0)
        for col in (first, second)
    )
    matches = F.array_remove(F.zip_with(left, right, lambda x, y: x == y), False)
    return F.when(
        first.isNotNull() & second.isNotNull(), F.size(matches) / F.size(left)
    )


def _numbered(keys: Sequence[str]) -> list[Column]:
    """Alias keys by position to avoid name collisions. They stay separate columns so their partitioning is reused."""
    return [F.col(key).alias(f"key_{index}") for index, key in enumerate(keys)]


def _weighted_minhash(
    df: DataFrame, keys: Sequence[str], samples: int, seed: int
) -> DataFrame:
    """Compute fingerprints, generating and aggregating all draws in one codegen loop without materializing them."""
    key_cols = [f"key_{index}" for index in range(len(keys))]
    hashes = ", ".join(
        f"xxhash64(term ^ block ^ {lane})" for lane in range(_SAMPLES_PER_BLOCK)
    )
    r = f"({_exponential_sql(0)} + {_exponential_sql(_UNIFORM_BITS)})"
    log_c = _table_lookup_sql(np.log(_gamma_quantiles()), 2 * _UNIFORM_BITS)
    beta = _uniform_sql(2 * _UNIFORM_BITS + _TABLE_BITS, _BETA_BITS)
    total_weight = "aggregate(terms, 0d, (total, entry) -> total + entry.weight)"
    candidates_df = (
        df.selectExpr(
            *key_cols,
            "xxhash64(terms) as content",
            f"{total_weight} / {_LOG_KEY_LIMIT}d as scale",
            "terms",
        )
        .withColumn("log_scale", F.log("scale"))
        .selectExpr(
            *key_cols,
            "content",
            "scale",
            "log_scale",
            "inline_outer(terms) as (term, weight)",
        )
        .withColumns(
            {"term": F.xxhash64(F.lit(seed), "term"), "log_weight": F.log("weight")}
        )
        .withColumn("room", F.expr("weight * weight / (scale * scale)"))
        .withColumn(
            "block", F.explode(F.lit(list(range(0, samples, _SAMPLES_PER_BLOCK))))
        )
        .selectExpr("*", f"posexplode(array({hashes})) as (lane, bits)")
        .withColumn("sample", F.expr("block | lane"))
        .filter(f"room is null or {_squared_lower_bound_sql()} < room")
        .withColumn("level", F.expr(f"floor(log_weight / {r} + {beta})"))
        .withColumn(
            "log_key", F.expr(f"log_scale + {log_c} - {r} * (level - {beta} + 1)")
        )
        .filter("log_weight is null or log_key < 0")
    )
    # Pack the key into the high bits and the sample's digest into the low bits, so a single min finds both.
    digest = f"xxhash64(term, level) & {2**_SAMPLE_BITS - 1}"
    entries_df = candidates_df.withColumn(
        "entry",
        F.expr(f"shiftleft(floor(log_key * {2**36}d), {_SAMPLE_BITS}) | {digest}"),
    )
    min_exprs = ", ".join(
        f"min(entry) filter (where sample = {sample})" for sample in range(samples)
    )
    samples_df = entries_df.groupBy(*key_cols, "content").agg(
        F.expr(f"array({min_exprs})").alias("entries")
    )
    hex_expr = f"lpad(hex(coalesce(entry, 0) & {2**_SAMPLE_BITS - 1}), {_HEX_DIGITS_PER_SAMPLE}, '0')"
    fingerprint_expr = f"lower(array_join(transform(entries, entry -> {hex_expr}), ''))"
    return samples_df.selectExpr(*key_cols, fingerprint_expr).toDF(*keys, "fingerprint")


def _squared_lower_bound_sql() -> str:
    """Build SQL for a lower bound on (key * weight)^2, which prunes most draws without a table lookup.

    The product key * weight is at least c exp(-r). Here exp(-r) is the product of two uniforms, and
    c at quantile q satisfies c^2 >= 2 q + 6 q^2.
    """
    u1, u2, q = (
        f"({_extract_bits_sql(shift, _TABLE_BITS)} * {2.0**-_TABLE_BITS}d)"
        for shift in (
            _UNIFORM_BITS - _TABLE_BITS,
            2 * _UNIFORM_BITS - _TABLE_BITS,
            2 * _UNIFORM_BITS,
        )
    )
    return f"({u1} * {u2}) * ({u1} * {u2}) * ({q} * (2d + 6d * {q}))"


def _exponential_sql(shift: int) -> str:
    """Build SQL for -ln(u), where u is the uniform at ``shift``. Two of these sum to a Gamma(2, 1) variate."""
    lookup_expr = _table_lookup_sql(
        -np.log(_quantile_midpoints()), shift + _UNIFORM_BITS - _TABLE_BITS
    )
    in_tail = f"{_extract_bits_sql(shift, _UNIFORM_BITS)} < {int(_TAIL_FRACTION * 2**_UNIFORM_BITS)}"
    return f"if({in_tail}, -ln({_uniform_sql(shift, _UNIFORM_BITS)}), {lookup_expr})"


def _gamma_quantiles() -> np.ndarray:
    grid = np.geomspace(1e-3, 20, 100_000)
    return np.interp(_quantile_midpoints(), 1 - (1 + grid) * np.exp(-grid), grid)


def _quantile_midpoints() -> np.ndarray:
    return (np.arange(2**_TABLE_BITS) + 0.5) / 2**_TABLE_BITS


def _table_lookup_sql(table: np.ndarray, shift: int) -> str:
    values = ",".join(f"{value:.6f}" for value in table)
    return f"get(cast(split('{values}', ',') as array<double>), int({_extract_bits_sql(shift, _TABLE_BITS)}))"


def _uniform_sql(shift: int, width: int) -> str:
    return f"(({_extract_bits_sql(shift, width)} + 0.5d) * {2.0**-width}d)"


def _extract_bits_sql(shift: int, width: int) -> str:
    return f"(shiftrightunsigned(bits, {shift}) & {2**width - 1})"
