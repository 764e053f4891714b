"""Interpolated Kneser-Ney character models of any size, stored as sorted hash arrays.

Spark computes the weights for all n-gram orders by aggregation. Each language's weights are then
sorted, partitioned by hash range and written to the shared folder, one shard per range. Models are
never collected to the driver, and text is never shuffled: a scoring task loads one shard at a time
and looks up the hashes in that shard's range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    lit,
    lpad,
    stack,
    substring,
    when,
)

from rollcall.llm.arrays import (
    to_binary_array,
    unflatten_bytes,
    find,
    flatten_bytes,
    hash_windows,
    mix64,
)
from rollcall.session import materialize, scratch_folder, create_small_dataframe
from rollcall.sources.files import HadoopFileSystem

_CHARACTER_BYTES = 4
_HALF_HASH_BITS = 32
_SHARD_CACHE_BYTES = 2**27


def pack_ngrams(code_points: np.ndarray) -> pa.BinaryArray:
    """Encode each row of code points as a binary ``gram`` with four bytes per character."""
    offsets = np.arange(len(code_points) + 1) * _CHARACTER_BYTES * code_points.shape[1]
    return unflatten_bytes(code_points.view(np.uint8).ravel(), offsets).cast(
        pa.binary()
    )


class Model(NamedTuple):
    """The first shard ID and the shard count of one language's model."""

    first_shard: int
    shards: int


@dataclass(frozen=True)
class ModelSet:
    """Sharded ``models`` keyed by ``(part, lang)`` and stored under ``folder``.

    ``written`` holds the IDs of the non-empty shards. Every model ultimately backs off to a
    uniform distribution over ``alphabet`` characters.
    """

    folder: str
    models: dict[tuple[str, str], Model]
    written: frozenset[int]
    alphabet: int

    @classmethod
    def fit(cls, counts_df: DataFrame, order: int, shard_size: int) -> ModelSet:
        """Fit one model per ``part`` and ``lang`` from the positive ``count`` of each ``gram``.

        No n-grams are pruned. Each shard holds about ``shard_size`` n-grams plus their contexts.
        """
        spark = counts_df.sparkSession
        count = col("count")
        level_keys = ["part", "lang", "length"]
        ngrams_df = materialize(_with_lower_orders(counts_df, order))
        alphabet_size = (
            ngrams_df.where("length = 1").select("gram").distinct().count() + 1
        )
        aggregates = F.count("*"), count_if(count == 1), count_if(count == 2)
        level_stats = sorted(ngrams_df.groupBy(*level_keys).agg(*aggregates).collect())

        models, next_shard = {}, 0
        for model_key, model_stats in groupby(level_stats, key=lambda row: row[:2]):
            models[model_key] = Model(
                next_shard, sum(row[3] for row in model_stats) // shard_size + 1
            )
            next_shard += models[model_key].shards
        level_params = [
            (*row[:3], _estimate_discount(*row[4:]), *models[row[:2]])
            for row in level_stats
        ]
        schema = "part string, lang string, length int, discount double, first long, shards long"
        # Small enough to broadcast: one row per model and n-gram order.
        params_df = broadcast(create_small_dataframe(spark, level_params, schema))
        weights_df = _compute_ngram_weights(
            ngrams_df.join(params_df, level_keys), order
        )

        folder = scratch_folder(spark)
        sharded_df = weights_df.repartition("shard").sortWithinPartitions(
            "shard", "hash"
        )
        sharded_df.write.partitionBy("shard").parquet(folder)
        fs = HadoopFileSystem(spark, folder)
        shard_ids = (
            name.split("=")[1] for name in fs.names(folder) if name.startswith("shard=")
        )
        return cls(
            fs.qualified(folder), models, frozenset(map(int, shard_ids)), alphabet_size
        )

    def languages(self, part: str) -> list[str]:
        return [lang for model_part, lang in self.models if model_part == part]

    def load_shard(self, shard_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Load a shard's sorted hashes and their weights."""
        if shard_id not in self.written:
            return np.zeros(0, np.int64), np.zeros(0)
        scheme, _, path = self.folder.partition(":")
        uri = path if scheme == "file" else self.folder.replace("s3a:", "s3:", 1)
        fs, path = pyarrow.fs.FileSystem.from_uri(uri)
        table = pq.read_table(
            f"{path}/shard={shard_id}", filesystem=fs, use_threads=False
        )
        return table["hash"].to_numpy(), table["weight"].to_numpy()


class ModelReader:
    """Per-task model reader that caches the first 128 MB of shards it loads."""

    def __init__(self, models: ModelSet):
        self._set = models
        self._held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self._room = _SHARD_CACHE_BYTES

    def bits(self, part: str, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per language, the negative log2 probability of each n-gram's last character."""
        num_ngrams, order = code_points.shape
        hashes, inverse = np.unique(
            _hash_keys_by_order(code_points), return_inverse=True
        )
        for lang in self._set.languages(part):
            weights = self._look_up(self._set.models[part, lang], hashes)
            probs = np.full(num_ngrams, 1 / self._set.alphabet)
            for context_indices, ngram_indices in inverse.reshape(order, 2, num_ngrams):
                backoff = weights[context_indices]
                probs = (
                    probs * np.where(backoff > 0, backoff, 1) + weights[ngram_indices]
                )
            yield -np.log2(probs)

    def _look_up(self, model: Model, hashes: np.ndarray) -> np.ndarray:
        """Look up the weights of sorted hashes, returning 0 for hashes not in the model."""
        split_points = np.searchsorted(
            _get_hash_range(hashes, model.shards), np.arange(1, model.shards)
        )
        keys_by_shard = enumerate(np.split(hashes, split_points), model.first_shard)
        weights = (
            find(*self._shard(shard_id), keys, 0.0)
            for shard_id, keys in keys_by_shard
            if len(keys)
        )
        return np.concatenate([np.zeros(0), *weights])

    def _shard(self, shard_id: int) -> tuple[np.ndarray, np.ndarray]:
        if shard_id in self._held:
            return self._held[shard_id]
        shard = self._set.load_shard(shard_id)
        self._room -= sum(array.nbytes for array in shard)
        if self._room >= 0:
            self._held[shard_id] = shard
        return shard


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    """Compute a 63-bit hash of each row of code points.

    Keys are left-padded with zeros to the highest order. Context keys also end in a zero in place
    of the predicted character. Text never contains zeros, so all orders can share one array.
    """
    return (mix64(hash_windows(keys, keys.shape[1])[:, 0]) >> np.uint64(1)).view(
        np.int64
    )


def _get_hash_range(hashes: np.ndarray, num_ranges: np.ndarray | int) -> np.ndarray:
    return (hashes >> (_HALF_HASH_BITS - 1)) * num_ranges >> _HALF_HASH_BITS


def _hash_keys_by_order(code_points: np.ndarray) -> np.ndarray:
    """Return the context hashes followed by the n-gram hashes for each order, lowest first."""
    hashes = []
    positions = np.arange(code_points.shape[1])
    for start in reversed(positions):
        ngrams = code_points * (positions >= start)
        hashes += [_hash_keys(ngrams * (positions < positions[-1])), _hash_keys(ngrams)]
    return np.concatenate(hashes)


def _ngram_suffix(length: Column) -> Column:
    return substring(
        "gram", -_CHARACTER_BYTES * length, _CHARACTER_BYTES * length
    ).alias("gram")


def _with_lower_orders(counts_df: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (distinct preceding characters)."""
    length = col("length")
    exploded_df = counts_df.withColumn(
        "length", explode(lit([*range(1, order)]).cast("array<int>"))
    )
    extensions_df = exploded_df.select(
        "part", "lang", length, _ngram_suffix(length + 1)
    ).distinct()
    continuations_df = extensions_df.groupBy(
        "part", "lang", length, _ngram_suffix(length)
    ).count()
    return continuations_df.unionByName(counts_df.withColumn("length", lit(order)))


def _estimate_discount(singletons: int, doubletons: int) -> float:
    return (
        min(max(singletons / (singletons + 2 * doubletons), 0.1), 0.9)
        if singletons
        else 0.5
    )


def _compute_ngram_weights(ngrams_df: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's discounted probability and each context's backoff weight."""

    @arrow_udf("hash long, range long")
    def hash_partition(keys: pa.Array, num_ranges: pa.Array) -> pa.Array:
        hashes = _hash_keys(
            flatten_bytes(to_binary_array(keys))[0].view(np.uint32).reshape(-1, order)
        )
        arrays = [hashes, _get_hash_range(hashes, num_ranges.to_numpy())]
        return pa.StructArray.from_arrays(arrays, ["hash", "range"])

    context = substring("gram", 1, _CHARACTER_BYTES * (col("length") - 1))
    # Window partitions are bounded: a context has at most one row per character of the alphabet.
    context_window = Window.partitionBy("part", "lang", context)
    total = F.sum("count").over(context_window)
    discount = col("discount")
    is_first = col("gram") == F.min("gram").over(context_window)
    discounted_df = ngrams_df.select(
        *("first", "shards", "gram"),
        concat(context, lit(bytes(_CHARACTER_BYTES))).alias("context"),
        ((col("count") - discount) / total).alias("kept"),
        when(is_first, discount * F.count("*").over(context_window) / total).alias(
            "saved"
        ),
    )
    entries = stack(lit(2), "gram", "kept", "context", "saved").alias("key", "weight")
    weights_df = discounted_df.select("first", "shards", entries).where(
        col("weight").isNotNull()
    )
    location = hash_partition(
        lpad("key", _CHARACTER_BYTES * order, lit(bytes(1))), "shards"
    )
    shard_id = (col("first") + location["range"]).alias("shard")
    return weights_df.select(shard_id, location["hash"].alias("hash"), "weight")
