"""Helpers that mitigate data skew by distributing a hot key's rows across tasks.

A shared guest account, a stuck session or one bulk load can account for a third of the log. Partial
aggregation reduces such a key before the shuffle, but joins and windows would send all its rows to
one task. These helpers use a small sample to decide where to split it. The sample only affects
partitioning, never the results.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

from tallyhouse.functions.instants import period_index

# Session config keys and their defaults: the minimum number of rows per slice, and the maximum
# size of a broadcast lookup table.
MIN_SLICE_ROWS = "spark.tallyhouse.minSliceRows"
MAX_BROADCAST_BYTES = "spark.tallyhouse.maxBroadcastBytes"
_DEFAULTS = {MIN_SLICE_ROWS: 20_000, MAX_BROADCAST_BYTES: 32 * 2**20}

_SLICES_PER_PARTITION = 8
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16

# Bloom filter sizing: keys per 64-bit word, and a cap on the word count to limit the broadcast size.
_KEYS_PER_WORD = 6
_MAX_WORDS = 2**21


@dataclass(frozen=True)
class Slices:
    """A partitioning of each key's ordered rows into contiguous ranges.

    ``index`` is non-decreasing in a key's sort order. ``is_cut`` depends only on the key and is true
    for every key whose rows may have more than one index.
    """

    index: Column
    is_cut: Column


def calendar_slices(timestamp: Column | str, duration: timedelta) -> Slices:
    """Return slices of equal duration, for data with a bounded number of rows per period."""
    return Slices(period_index(timestamp, duration), lit(True))


def compute_balanced_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Slices | None:
    """Return slices of roughly equal size for the hot keys, or None if there are no hot keys.

    ``order_by`` names non-null timestamp or integer columns. Slice boundaries use all of them, so
    even rows with the same timestamp can be split. ``df`` can be any cheap proxy with the same
    distribution as the rows to be sliced.
    """
    dtypes = dict(df.dtypes)
    sort_exprs = [_key_hash_sql(keys)]
    sort_exprs += [
        f"unix_micros({name})" if dtypes[name] == "timestamp" else f"bigint({name})"
        for name in order_by
    ]
    sample = sorted(_collect_sample(df, sort_exprs))
    hot_keys = _find_hot_keys(sample)
    boundaries = sorted(
        {
            boundary
            for boundary in sample[::_SAMPLES_PER_SLICE]
            if boundary[0] in hot_keys
        }
    )
    if not boundaries:
        return None

    # Binary search for the number of boundaries at or before the row.
    boundaries_sql = ", ".join(
        f"array({_bigint_literals(boundary)})" for boundary in boundaries
    )
    strides_sql = ", ".join(
        str(1 << power) for power in reversed(range(len(boundaries).bit_length()))
    )
    predicate_sql = f"get(array({boundaries_sql}), passed + stride - 1) <= array({', '.join(sort_exprs)})"
    slice_index = expr(
        f"aggregate(array({strides_sql}), 0, (passed, stride) -> IF({predicate_sql}, passed + stride, passed))"
    )
    is_hot_key = _key_hash_in(keys, hot_keys)
    return Slices(when(is_hot_key, slice_index).otherwise(0), is_hot_key)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to distribute their rows across tasks.

    ``lookup`` should have few rows per key; a hot key's rows are replicated in proportion to its frequency.
    The salt is a hash of the whole row, so partitioning is deterministic across task retries.
    ``sample`` is a cheaper proxy for ``df`` used to detect hot keys.
    """
    keys_by_salt_count = defaultdict(list)
    for key_hash, num_slices in _find_hot_keys(
        _collect_sample(df if sample is None else sample, [_key_hash_sql(keys)])
    ).items():
        keys_by_salt_count[1 << num_slices.bit_length()].append(key_hash)
    if not keys_by_salt_count:
        return df.join(lookup, list(keys), how)

    salt_count = coalesce(
        *(
            when(_key_hash_in(keys, hot_keys), count)
            for count, hot_keys in keys_by_salt_count.items()
        ),
        lit(1),
    )
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), salt_count))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small, else ``salted_join``. Its size should be cheap to compute."""
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= _get_int_conf(lookup, MAX_BROADCAST_BYTES):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how, sample)


def bloom_prefilter(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose key is in ``lookup``, plus some false positives, without shuffling ``df``.

    Use before an exact join to avoid shuffling unmatched rows. The join keys, which must have the same types on
    both sides, are broadcast as a Bloom filter of bounded size. The false positive rate rises as the filter fills.
    """
    hash_sql = _key_hash_sql(keys)
    num_words = min(lookup.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = expr(f"pmod(shiftright({hash_sql}, 18), {num_words})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
            for offset in (0, 6, 12)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    return df.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & (col("_bits").bitwiseAND(bitmask) == bitmask),
        "semi",
    )


def ensure_min_parallelism(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, unique_column)
    )


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _collect_sample(df: DataFrame, exprs: Sequence[str]) -> list[tuple[int, ...]]:
    """Collect the integer ``exprs`` from a sample of about ``_SAMPLES_PER_SLICE`` rows per target slice."""
    row_count = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(
        num_partitions * _SLICES_PER_PARTITION,
        row_count // _get_int_conf(df, MIN_SLICE_ROWS),
        _MAX_SLICES,
    )
    if num_slices < 2:
        return []
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count)
    return [
        tuple(row)
        for row in df.sample(fraction=fraction, seed=0).selectExpr(*exprs).collect()
    ]


def _find_hot_keys(sample: Iterable[tuple[int, ...]]) -> dict[int, int]:
    """Return a mapping of key hash to slice count for keys that fill at least two slices."""
    slice_counts = {
        key_hash: count // _SAMPLES_PER_SLICE
        for key_hash, count in Counter(row[0] for row in sample).items()
    }
    return {
        key_hash: num_slices
        for key_hash, num_slices in slice_counts.items()
        if num_slices >= 2
    }


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    return expr(f"{_key_hash_sql(keys)} IN ({_bigint_literals(hashes)})")


def _bigint_literals(numbers: Iterable[int]) -> str:
    return ", ".join(f"{number}L" for number in numbers)
