"""Token id storage: one stream for the whole corpus, in compressed chunks that can be read independently.

The stream is split into *shards*, one per write task, and each shard into *chunks* of a fixed number of ids;
only a shard's last chunk may be shorter. A chunk is transposed into byte planes, low bytes first. High
bytes are much more predictable than low ones, so each plane is compressed separately with zstandard.

A token folder contains two tables. Parquet serves only as a container, so that Spark's commit protocol
protects them against failed tasks on any file system.

- ``chunks``: ``shard``, ``offset`` within the shard, ``n_ids``, the ``planes``, and the ``documents`` that overlap
  the chunk, each with its ``doc_id``, ``offset`` in the shard and ``n_ids``.
- ``index``: each chunk's ``shard``, ``offset``, ``n_ids``, ``start`` in the stream, ``stored_bytes`` and ``file``.
  It is written last, so its presence marks the folder as complete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.corpus import ROW_KEY, row_key, text_or_empty
from macropanel.llm.encoding import TextEncoder
from macropanel.llm.words import (
    ARROW_BATCH_BYTES,
    broadcast_with_code,
    limit_arrow_batch_size,
    counts_to_offsets,
    iter_slabs,
)
from macropanel.operators.lookup import lookup
from macropanel.operators.ordering import with_running_totals
from macropanel.scratch import staged

CHUNK_IDS = 1 << 18
_CHUNK_SCHEMA = (
    "shard int, offset long, n_ids long, planes array<binary>, "
    "documents array<struct<doc_id: long, offset: long, n_ids: long>>"
)
_DOCUMENT_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("offset", pa.int64()), ("n_ids", pa.int64())]
)
# Rows are large and already compressed, so keep row groups small and check their size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    chunk_ids: int = CHUNK_IDS,
) -> None:
    """Tokenize each text, append ``end_id``, and write all ids to a new folder in ascending ``doc_id`` order.

    A null or empty text produces only the end id. Rows are not deduplicated, so a document repeated in a
    data mix is repeated in the stream. Different texts with the same id are ordered by hash.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    encoder = TextEncoder(tokenizer_file)
    byte_width = -(-max(encoder.largest_id, end_id, 1).bit_length() // 8)
    # Workers reuse a broadcast across tasks, which also preserves the encoder's word cache.
    broadcast_encoder = broadcast_with_code(spark, encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _ShardBuffer(TaskContext.get().partitionId(), chunk_ids, byte_width)
        for batch in batches:
            for slab in iter_slabs(batch["text"], 2 * ARROW_BATCH_BYTES):
                ids, counts = broadcast_encoder.value.encode(batch["text"][slab])
                shard.add(
                    batch["doc_id"][slab],
                    np.insert(ids, np.cumsum(counts), end_id),
                    counts + 1,
                )
                yield from shard.chunks(at_least=chunk_ids)
                # Arrow's memory pool would otherwise retain every buffer the word cache has outgrown.
                pa.default_memory_pool().release_unused()
        yield from shard.chunks(at_least=1)

    sorted_df = documents.select(
        F.col("doc_id").cast("long"), *row_key(), text_or_empty().alias("text")
    ).orderBy(*ROW_KEY)
    sorted_df.drop(*ROW_KEY).mapInArrow(write_shard, _CHUNK_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{folder}/chunks")
    _build_index(_read_chunks(spark, f"{folder}/chunks")).write.parquet(
        f"{folder}/index"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` in the stream, and ``ids`` as little-endian uint32 bytes.

    Only documents that span a chunk boundary are shuffled, to reassemble their fragments.
    """
    limit_arrow_batch_size(spark)
    chunks = _read_chunks(spark, f"{folder}/chunks")

    def read_fragments(single_chunk: bool) -> DataFrame:
        def should_include(document):
            start = document["offset"] - F.col("offset")
            return (
                (start >= 0) & (start + document["n_ids"] <= F.col("n_ids"))
            ) == single_chunk

        filtered_df = chunks.withColumn(
            "documents", F.filter("documents", should_include)
        )
        return filtered_df.mapInArrow(
            _extract_document_fragments,
            "shard int, chunk long, doc_id long, offset long, ids binary",
        )

    sorted_fragments = F.sort_array(F.collect_list(F.struct("chunk", "ids")))["ids"]
    merged_ids = F.aggregate(
        sorted_fragments, F.lit(b""), lambda acc, fragment: F.concat(acc, fragment)
    ).alias("ids")
    multi_chunk_df = (
        read_fragments(single_chunk=False)
        .groupBy("shard", "doc_id", "offset")
        .agg(merged_ids)
    )
    shard_starts = (
        read_index(spark, folder).filter(F.col("offset") == 0).select("shard", "start")
    )
    joined_df = lookup(
        read_fragments(single_chunk=True).drop("chunk").unionByName(multi_chunk_df),
        shard_starts,
        ["shard"],
    )
    return joined_df.select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "ids"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/index")


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> np.ndarray:
    """Return the ids in ``[start, stop)``, such as one training sequence, reading only the overlapping chunks."""
    overlapping_df = read_index(spark, folder).filter(
        (F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start)
    )
    id_slices = [np.zeros(0, np.uint32)]
    for entry in sorted(overlapping_df.collect(), key=lambda entry: entry.start):
        chunk = _read_chunks(spark, f"{folder}/chunks/{entry.file}").filter(
            F.col("offset") == entry.offset
        )
        ids = decompress_planes(chunk.select("planes").first().planes)
        id_slices.append(ids[max(start - entry.start, 0) : stop - entry.start])
    return np.concatenate(id_slices)


def compress_planes(ids: np.ndarray, byte_width: int) -> list[bytes]:
    """Compress the ``byte_width`` lowest byte planes of the ids, each as a zstandard frame with a checksum."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T[:byte_width]
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def decompress_planes(frames: list[bytes]) -> np.ndarray:
    planes = [np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames]
    ids = np.zeros((len(planes[0]), 4), np.uint8)
    for byte_index, plane in enumerate(planes):
        ids[:, byte_index] = plane
    return ids.view("<u4").ravel()


class _ShardBuffer:
    """Buffer that holds one write task's token ids until they fill a chunk."""

    def __init__(self, shard_id: int, chunk_ids: int, byte_width: int):
        self._number = shard_id
        self._chunk_ids = chunk_ids
        self._width = byte_width
        self._offset = 0
        self._ids = np.zeros(0, np.uint32)
        self._documents = pa.array([], _DOCUMENT_TYPE)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        offsets = self._offset + len(self._ids) + counts_to_offsets(counts)[:-1]
        new_docs = pa.StructArray.from_arrays(
            [doc_ids, pa.array(offsets), pa.array(counts)], fields=list(_DOCUMENT_TYPE)
        )
        self._ids, self._documents = np.concatenate([self._ids, ids]), pa.concat_arrays(
            [self._documents, new_docs]
        )

    def chunks(self, at_least: int) -> Iterator[pa.RecordBatch]:
        while len(self._ids) >= at_least:
            ids, self._ids = self._ids[: self._chunk_ids], self._ids[self._chunk_ids :]
            stop = self._offset + len(ids)
            offsets = self._documents.field("offset").to_numpy()
            n_started = np.searchsorted(offsets, stop)
            n_finished = np.searchsorted(
                offsets + self._documents.field("n_ids").to_numpy(), stop, side="right"
            )
            yield pa.record_batch(
                {
                    "shard": pa.array([self._number], pa.int32()),
                    "offset": [self._offset],
                    "n_ids": [len(ids)],
                    "planes": [compress_planes(ids, self._width)],
                    "documents": pa.ListArray.from_arrays(
                        [0, n_started], self._documents[:n_started]
                    ),
                }
            )
            self._offset, self._documents = stop, self._documents[n_finished:]


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_CHUNK_SCHEMA).parquet(path)


def _build_index(chunks: DataFrame) -> DataFrame:
    stored_bytes = F.aggregate(
        "planes", F.lit(0), lambda acc, plane: acc + F.length(plane)
    ).alias("stored_bytes")
    entries = staged(
        chunks.select(
            "shard",
            "offset",
            "n_ids",
            stored_bytes,
            F.col("_metadata.file_name").alias("file"),
        )
    )
    shard_sizes = (
        entries.groupBy("shard")
        .agg(F.sum("n_ids").alias("size"))
        .withColumn("stream", F.lit(0))
    )
    shard_starts = with_running_totals(
        staged(shard_sizes), ["stream"], ["shard"], {"ids": F.col("size")}
    )
    joined_df = lookup(
        entries, staged(shard_starts.select("shard", "ids_before")), ["shard"]
    )
    return joined_df.withColumn("start", F.col("ids_before") + F.col("offset")).drop(
        "ids_before"
    )


def _extract_document_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the fragment of each listed document that falls within its chunk."""
    for batch in batches:
        for shard, offset, planes, documents in zip(
            *batch.select(["shard", "offset", "planes", "documents"]).columns
        ):
            if len(documents) == 0:
                continue
            ids = decompress_planes(planes.as_py())
            doc_ids, offsets, counts = documents.values.flatten()
            starts = offsets.to_numpy() - offset.as_py()
            spans = zip(np.maximum(starts, 0), starts + counts.to_numpy())
            yield pa.record_batch(
                {
                    "shard": pa.repeat(shard, len(starts)),
                    "chunk": pa.repeat(offset, len(starts)),
                    "doc_id": doc_ids,
                    "offset": offsets,
                    "ids": [ids[start:stop].tobytes() for start, stop in spans],
                }
            )
