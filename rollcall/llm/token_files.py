"""Store a corpus as a single compressed stream of token ids that can be decoded in parallel.

A token files directory contains two tables. Parquet serves only as a container, so that Spark can
write and commit the files on any file system and skip blocks outside the requested range.

- ``blocks`` has one row per block of whole, consecutive documents: its ``start`` and ``end``
  offsets in the stream, the documents' ``doc_ids`` and ``lengths``, the ``checkpoints`` and
  ``words`` from ``rans``, and a CRC-32 ``checksum`` of the start offset, document index and token
  ids. Its ``part=N`` partitions are in stream order.
- ``frequencies`` is the frequency table used to encode all blocks. It is written last, so the
  output of an interrupted write cannot be read. It also stores each id's raw ``count``. The counts
  sum to the stream length, which lets readers detect missing blocks even at the end of the stream.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from rollcall.llm.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
    iter_row_slices,
    iter_text_slices,
)
from rollcall.llm.columns import text_or_empty
from rollcall.llm.rans import (
    TOKENS_PER_SPAN,
    EncodedBlock,
    RansCodec,
    normalize_frequencies,
)
from rollcall.llm.token_ids import TextEncoder
from rollcall.operators.skew import HotKeys, salted_join
from rollcall.session import intermediate_scope, materialize, scratch_folder
from rollcall.sources.files import literal_path
from rollcall.sources.keyed import KeyProbe

_INDEX_SCHEMA = "start long, end long, doc_ids array<long>, lengths array<long>"
_PLAIN_BLOCK_SCHEMA = f"part int, {_INDEX_SCHEMA}, ids binary"
_ENCODED_BLOCK_SCHEMA = (
    f"{_INDEX_SCHEMA}, checkpoints binary, words binary, checksum long, part int"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long"
_FREQUENCIES_SCHEMA = "id long, frequency long, count long"

_TEXT_BYTES_PER_BATCH = 2**23
_TOKENS_PER_BATCH = 2**22
# The rANS words are already compressed. Small row groups improve data skipping and reduce reader
# memory usage.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**24),
}


class CorruptBlockError(ValueError):
    """Raised when a decoded block fails its checksum."""


class NonContiguousStreamError(ValueError):
    """Raised when blocks overlap or leave a gap in the token stream."""


class TokenFiles:
    """Reader and writer for the token files at ``path``, by default a new shared scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or scratch_folder(spark)).rstrip("/")

    def write(
        self,
        documents: DataFrame,
        tokenizer: Tokenizer,
        end_id: int,
        block_tokens: int = 4 * TOKENS_PER_SPAN,
    ) -> None:
        """Write all token ids of each text, followed by ``end_id``, in ascending ``doc_id`` order.

        A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` come first, and
        rows with duplicate ids are all written, ordered by text hash. A document longer than
        ``block_tokens`` gets its own block. Empty input produces files with no blocks. Other
        columns are ignored, and existing files are never overwritten.
        """
        encoder = TextEncoder(self.spark, tokenizer)
        if not 0 <= end_id < encoder.id_count:
            raise ValueError(f"The tokenizer has no id {end_id}")
        # Break ties by input partition id so that heavily duplicated rows can still be split
        # across partitions.
        sort_keys = ["doc_id", xxhash64("text"), "part"]
        texts = documents.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        sorted_texts = (
            texts.withColumn("part", spark_partition_id())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("part", spark_partition_id())
        )
        tokenise = partial(
            _tokenise, encoder=encoder, end_id=end_id, block_tokens=block_tokens
        )

        with intermediate_scope(self.spark):
            plain_blocks = materialize(
                sorted_texts.mapInArrow(tokenise, _PLAIN_BLOCK_SCHEMA)
            )
            counts = _count_ids(plain_blocks, encoder)
            frequencies = normalize_frequencies(counts)
            part_sizes = dict(sorted(plain_blocks.groupBy("part").max("end").collect()))
            part_starts = dict(
                zip(part_sizes, accumulate(part_sizes.values(), initial=0))
            )
            coder = RansCodec(frequencies)
            id_type = encoder.id_type
            compress = partial(
                _compress, coder=coder, id_type=id_type, part_starts=part_starts
            )
            blocks = plain_blocks.mapInArrow(
                compress, _ENCODED_BLOCK_SCHEMA
            ).sortWithinPartitions("part", "start")
            blocks.write.options(**_PARQUET_OPTIONS).partitionBy("part").parquet(
                f"{self.path}/blocks"
            )
        table = pa.table(
            {"id": np.arange(len(counts)), "frequency": frequencies, "count": counts}
        )
        self.spark.createDataFrame(table).coalesce(1).write.parquet(
            f"{self.path}/frequencies"
        )

    def read(
        self, start: int = 0, end: int | None = None, packed: bool = False
    ) -> DataFrame:
        """Read the documents that overlap a token range, by default the whole stream.

        Each row has ``doc_id``, ``start``, ``n_tokens`` and ``ids``. ``ids`` is an array or, if
        ``packed``, a binary value of little-endian uint32s. Token ids are never shuffled. A block
        that fails its checksum raises ``CorruptBlockError``. If a block in the range is missing or
        duplicated, e.g. after a faulty copy, this call raises ``NonContiguousStreamError``.
        """
        coder, length = self._coder_and_length()
        starts_before_end = lit(True) if end is None else col("start") < end
        blocks = self._open("blocks", _ENCODED_BLOCK_SCHEMA).where(
            starts_before_end & (col("end") > start)
        )
        _validate_contiguous(
            blocks, max(start, 0), length if end is None else min(end, length)
        )
        documents = _decode_documents(blocks, coder, packed)
        return documents.where(
            starts_before_end & (col("start") + col("n_tokens") > start)
        )

    def find(self, requested_ids: DataFrame, packed: bool = False) -> DataFrame:
        """Look up documents by ``doc_id``, returning the same schema as ``read``.

        Only matching blocks are decoded. Null and unknown ids are ignored, and ``requested_ids``
        is deduplicated. A missing block anywhere in the stream raises ``NonContiguousStreamError``,
        since it may have contained a requested document.
        """
        coder, length = self._coder_and_length()
        blocks = self._open("blocks", _ENCODED_BLOCK_SCHEMA)
        _validate_contiguous(blocks, 0, length)
        doc_ids = materialize(
            requested_ids.select(col("doc_id").cast("long")).distinct()
        )
        index = blocks.select("start", explode("doc_ids").alias("doc_id"))
        hot_keys = HotKeys.of(index, "doc_id")
        starts = materialize(
            salted_join(index, doc_ids, "doc_id", "left_semi", hot_keys).select("start")
        )
        documents = _decode_documents(
            KeyProbe(starts, "start").rows_in(blocks), coder, packed
        )
        return salted_join(documents, doc_ids, "doc_id", "left_semi", hot_keys)

    def damaged_blocks(self) -> DataFrame:
        """Return the ``start``, ``end`` and ``doc_ids`` of every block that fails its checksum.

        Unlike ``read``, this does not fail fast, so it shows which ranges are still valid.
        """
        filter_corrupt = partial(
            _filter_corrupt_blocks, coder=self._coder_and_length()[0]
        )
        blocks = self._open("blocks", _ENCODED_BLOCK_SCHEMA).mapInArrow(
            filter_corrupt, _ENCODED_BLOCK_SCHEMA
        )
        return blocks.select("start", "end", "doc_ids")

    def _coder_and_length(self) -> tuple[RansCodec, int]:
        table = self._open("frequencies", _FREQUENCIES_SCHEMA).toArrow().sort_by("id")
        return RansCodec(table["frequency"].to_numpy()), int(
            table["count"].to_numpy().sum()
        )

    def _open(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            literal_path(f"{self.path}/{name}")
        )


def _decode_documents(blocks: DataFrame, coder: RansCodec, packed: bool) -> DataFrame:
    schema = f"{_DOCUMENTS_SCHEMA}, ids {'binary' if packed else 'array<int>'}"
    return blocks.mapInArrow(partial(_decompress, coder=coder, packed=packed), schema)


def _validate_contiguous(blocks: DataFrame, start: int, end: int) -> None:
    """Check for gaps and overlaps: block starts and ends must balance at every interior offset."""
    if start >= end:
        return
    bounds = array(greatest("start", lit(start)), least("end", lit(end)))
    by_offset = blocks.select(posexplode(bounds).alias("is_end", "place")).groupBy(
        "place"
    )
    unmatched = by_offset.agg(F.sum(1 - 2 * col("is_end")).alias("opened")).where(
        "opened != 0"
    )
    actual = set(map(tuple, unmatched.orderBy("place").take(3)))
    if mismatches := actual ^ {(start, 1), (end, -1)}:
        raise NonContiguousStreamError(
            f"A block is lost or repeated at token {min(mismatches)[0]}"
        )


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return unflatten_bytes(ids.view(np.uint8), offsets * ids.itemsize).cast(pa.binary())


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to bound codec memory usage. Even a tiny block takes up a full span."""
    for batch in batches:
        sizes = batch["end"].to_numpy() - batch["start"].to_numpy()
        yield from (
            batch[rows]
            for rows in iter_row_slices(
                lengths_to_offsets(sizes + TOKENS_PER_SPAN), _TOKENS_PER_BATCH
            )
        )


def _tokenise(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenise one partition into uncompressed blocks with partition-relative offsets."""
    tokens_written = 0
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            ids, offsets = encoder.encode(texts)
            ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
            block_bounds = np.array(
                [0, *(block.stop for block in iter_row_slices(offsets, block_tokens))]
            )
            yield pa.record_batch(
                {
                    "part": pa.repeat(batch["part"][0], len(block_bounds) - 1),
                    "start": tokens_written + offsets[block_bounds[:-1]],
                    "end": tokens_written + offsets[block_bounds[1:]],
                    "doc_ids": to_list_array(batch["doc_id"][rows], block_bounds),
                    "lengths": to_list_array(np.diff(offsets), block_bounds),
                    "ids": _pack_ids(ids, offsets[block_bounds]),
                }
            )
            tokens_written += len(ids)


def _count_ids(plain_blocks: DataFrame, encoder: TextEncoder) -> np.ndarray:
    """Count token ids across all blocks, collecting only one total per id to the driver."""
    id_type = encoder.id_type
    id_count = encoder.id_count

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_count, np.int64)
        for batch in batches:
            for _, blocks in iter_text_slices(batch["ids"]):
                counts += np.bincount(
                    flatten_bytes(blocks)[0].view(id_type), minlength=id_count
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = plain_blocks.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    ids, totals = partial_counts.groupBy("id").sum("count").toArrow().columns
    counts = np.zeros(id_count, np.int64)
    counts[ids.to_numpy()] = totals.to_numpy()
    return counts


def _checksum(
    start: int, doc_ids: pa.ListScalar, lengths: pa.ListScalar, ids: np.ndarray
) -> int:
    index = np.concatenate(
        ([start], doc_ids.values.fill_null(0), lengths.values)
    ).astype("<i8")
    return zlib.crc32(ids.astype("<u4", copy=False), zlib.crc32(index))


def _compress(
    batches: Iterator[pa.RecordBatch],
    coder: RansCodec,
    id_type: np.dtype,
    part_starts: Mapping[int, int],
) -> Iterator[pa.RecordBatch]:
    for blocks in _split_batches(batches):
        ids = [np.frombuffer(raw_ids.as_buffer(), id_type) for raw_ids in blocks["ids"]]
        _, checkpoints, words = zip(*coder.encode(ids))
        offsets = np.array([part_starts[part] for part in blocks["part"].to_pylist()])
        starts = blocks["start"].to_numpy() + offsets
        yield pa.record_batch(
            {
                "start": starts,
                "end": blocks["end"].to_numpy() + offsets,
                "doc_ids": blocks["doc_ids"],
                "lengths": blocks["lengths"],
                "checkpoints": checkpoints,
                "words": words,
                "checksum": list(
                    map(_checksum, starts, blocks["doc_ids"], blocks["lengths"], ids)
                ),
                "part": blocks["part"],
            }
        )


def _decode_blocks(
    blocks: pa.RecordBatch, coder: RansCodec
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each block's decoded token ids and a mask of the blocks that fail their checksum."""
    starts = blocks["start"].to_numpy()
    sizes = blocks["end"].to_numpy() - starts
    encoded = map(
        EncodedBlock,
        sizes,
        blocks["checkpoints"].to_pylist(),
        blocks["words"].to_pylist(),
    )
    decoded = coder.decode(list(encoded))
    checksums = list(
        map(_checksum, starts, blocks["doc_ids"], blocks["lengths"], decoded)
    )
    return decoded, blocks["checksum"].to_numpy() != checksums


def _filter_corrupt_blocks(
    batches: Iterator[pa.RecordBatch], coder: RansCodec
) -> Iterator[pa.RecordBatch]:
    for blocks in _split_batches(batches):
        yield blocks.filter(_decode_blocks(blocks, coder)[1])


def _decompress(
    batches: Iterator[pa.RecordBatch], coder: RansCodec, packed: bool
) -> Iterator[pa.RecordBatch]:
    for blocks in _split_batches(batches):
        starts = blocks["start"].to_numpy()
        lengths = blocks["lengths"]
        sizes = blocks["end"].to_numpy() - starts
        decoded, is_corrupt = _decode_blocks(blocks, coder)
        if len(corrupt_starts := starts[is_corrupt]):
            raise CorruptBlockError(
                f"The block that starts at token {corrupt_starts[0]} fails its checksum"
            )

        ids = np.concatenate(decoded)
        offsets = lengths_to_offsets(lengths.flatten().to_numpy())
        offset_shifts = np.repeat(
            starts - lengths_to_offsets(sizes)[:-1], lengths.value_lengths()
        )
        yield pa.record_batch(
            {
                "doc_id": blocks["doc_ids"].flatten(),
                "start": offsets[:-1] + offset_shifts,
                "n_tokens": lengths.flatten(),
                "ids": (
                    _pack_ids(ids, offsets)
                    if packed
                    else to_list_array(ids.astype(np.int32), offsets)
                ),
            }
        )
