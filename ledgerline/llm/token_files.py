"""Read and write a tokenized corpus as flat binary files that can be memory-mapped for training.

Each shard consists of three headerless files of little-endian integers:

- ``<shard>.tokens``: the concatenated token ids, as uint16 if the vocabulary fits and uint32 otherwise.
- ``<shard>.offsets``: uint64; each document's start offset in the shard, followed by the total token count.
- ``<shard>.docs``: int64; the non-null document ids. Documents with a null id come first in the shard.

``manifest`` is a Parquet table listing the shards. Its ``base`` column is the token count of all preceding shards.
Each task attempt writes to unique file names and only successful tasks are recorded in the manifest, so a lost
executor at worst leaves orphaned files that are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import arrays, tokens
from ledgerline.llm.arrays import Texts
from ledgerline.llm.corpus import PortableBroadcast, documents, with_prefix_sum
from ledgerline.session import stored, get_parallelism
from ledgerline.sources import files

SHARD_SCHEMA = "shard string, number long, n_docs long, n_tokens long, id_bytes long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the ids in ascending ``doc_id`` order and return the manifest.

    ``folder`` must be accessible to all executors and must not already contain a manifest. A shard is closed once it
    reaches ``shard_tokens`` tokens, but a document is never split across shards, regardless of its length.

    Each row is one document: null ids come first, and rows with the same id are ordered by the CRC-32 of their text.
    Null or empty text produces only ``end_id``. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    files.make_folder(spark, folder)
    encoder_bc = PortableBroadcast(spark, tokens.Encoder(tokenizer_path, end_id))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = arrays.rechunk_batches(
            batches, "text", min(arrays.CHUNK_BYTES, shard_tokens)
        )
        encoded = (
            (chunk["doc_id"], encoder_bc.value.encode(chunk["text"]))
            for chunk in chunks
        )
        for shard_idx, first_chunk in enumerate(encoded):
            shard = f"shard-{uuid.uuid4().hex}"
            n_docs, n_tokens = _write_shard(
                f"{folder}/{shard}", chain([first_chunk], encoded), shard_tokens
            )
            row = {
                "shard": shard,
                "number": shard_idx,
                "n_docs": n_docs,
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist(
                [row | {"id_bytes": encoder_bc.value.dtype.itemsize}]
            )

    written = (
        documents(docs)
        .orderBy("doc_id", F.crc32("text"))
        .mapInArrow(write_shards, SHARD_SCHEMA)
    )
    shards = stored(written.withColumn("partition", F.spark_partition_id()), "shards")
    with_prefix_sum(shards, ["partition", "number"], "n_tokens", "base").write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document, using only the files in ``folder``.

    ``start`` is the token count of all preceding documents, and ``ids`` contains little-endian uint32 token ids.
    The read fails if a shard's file sizes do not match the manifest.
    """
    folder = files.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(folder, shard)

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(get_parallelism(spark)).mapInArrow(
        read_shards, DOCUMENT_SCHEMA
    )


def _write_shard(
    path: str, encoded: Iterable[tuple[pa.Array, Texts]], shard_tokens: int
) -> tuple[int, int]:
    filesystem, path = files.resolve_arrow_path(path)
    n_docs = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}.tokens") as token_file,
        filesystem.open_output_stream(f"{path}.offsets") as offset_file,
        filesystem.open_output_stream(f"{path}.docs") as doc_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for doc_ids, token_ids in encoded:
            token_file.write(token_ids.data)
            offset_file.write((n_tokens + token_ids.offsets[1:]).astype("<u8"))
            doc_file.write(doc_ids.drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(token_ids.data)
            if n_tokens >= shard_tokens:
                break
    return n_docs, n_tokens


def _read_shard(folder: str, shard: dict) -> Iterator[pa.RecordBatch]:
    path = f"{folder}/{shard['shard']}"
    token_ids = _load_array(f"{path}.tokens", f"<u{shard['id_bytes']}")
    offsets = _load_array(f"{path}.offsets", "<u8").astype(np.int64)
    if len(token_ids) != shard["n_tokens"] or len(offsets) != shard["n_docs"] + 1:
        raise ValueError(f"{path} does not have the size that the manifest states")
    non_null_ids = pa.array(_load_array(f"{path}.docs", "<i8"))
    doc_ids = pa.concat_arrays(
        [pa.nulls(shard["n_docs"] - len(non_null_ids), pa.int64()), non_null_ids]
    )
    for rows in arrays.slice_by_size(np.diff(offsets), IDS_PER_BATCH):
        bounds = offsets[rows.start : rows.stop + 1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[rows],
                "start": shard["base"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": tokens.to_uint32_binary(
                    Texts(token_ids[bounds[0] : bounds[-1]], bounds - bounds[0])
                ),
            }
        )


def _load_array(path: str, dtype: str) -> np.ndarray:
    """Load a file as a NumPy array, memory-mapping local files and reading remote files into memory."""
    filesystem, path = files.resolve_arrow_path(path)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as file:
        return np.frombuffer(file.read_buffer(), dtype)
