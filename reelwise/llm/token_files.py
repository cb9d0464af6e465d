"""Store a corpus as compressed token id files that give training jobs random access to any token.

A folder contains ``shards/*.pfor`` and a Parquet ``manifest`` that defines their order. Executors write and read
the shards through PyArrow, so the folder must be on a shared disk, HDFS, S3, GCS or Azure. The shard layout is

    patched frame-of-reference blocks (see ``pfor``) | block start offsets and end offset, i64 | documents | footer.

Every task attempt uses new file names, and the manifest is written last. A lost executor therefore leaves
at worst an orphaned file.
"""

from collections.abc import Iterator
from contextlib import closing
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import pfor
from reelwise.llm.columns import sanitize_text
from reelwise.llm.frames import keep, with_prefix_sums
from reelwise.llm.tokenizing import BroadcastTokenizer, serialize_token_ids
from reelwise.sources.files import Location

_MAGIC = b"PFORIDS1"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_FOOTER_DTYPE = np.dtype(
    [("index_at", "<i8"), ("n_blocks", "<i8"), ("n_documents", "<i8"), ("magic", "S8")]
)

_SHARD_SCHEMA = "file string, first_doc_id bigint, number int, n_documents bigint, n_tokens bigint, n_bytes bigint"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    percentile: float = 90,
    shard_tokens: int = 1 << 27,
) -> None:
    """Write each document's token ids, followed by ``end_id``, in ascending ``doc_id`` order.

    Null texts are treated as empty. Null ids sort first, ties are ordered by text, and duplicate rows are preserved.
    A shard is closed after the batch that brings it to ``shard_tokens``; documents are never split across shards.
    Empty input produces an empty manifest. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    root = Location(docs.sparkSession, folder)
    if (root / "manifest").exists():
        raise FileExistsError(f"{folder} holds token files already")
    (root / "shards").make_folder()
    shards_uri = (root / "shards").uri()

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, shard_number = None, 0
        for batch in batches:
            offset = 0
            for ids, counts in tokenizer.encode(batch["text"], end_id):
                writer = writer or _ShardWriter(shards_uri, shard_number, percentile)
                writer.add(batch["doc_id"][offset : offset + len(counts)], ids, counts)
                offset += len(counts)
                if writer.n_tokens >= shard_tokens:
                    yield writer.finish()
                    writer, shard_number = None, shard_number + 1
        if writer:
            yield writer.finish()

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = keep(ordered.mapInArrow(write_shards, _SHARD_SCHEMA))
    manifest = with_prefix_sums(
        shards, [], ["first_doc_id", "number"], first_token=F.col("n_tokens")
    )
    manifest.drop("number").write.parquet((root / "manifest").path)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its ``file``, ``first_doc_id``, corpus offset ``first_token``, and sizes."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``token_ids``.

    See ``serialize_token_ids`` for the binary format of ``token_ids``.
    """
    shards_uri = Location(spark, f"{folder}/shards").uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with closing(ShardReader(f"{shards_uri}/{entry['file']}")) as shard:
                yield from shard.batches(entry["first_token"])

    manifest = read_manifest(spark, folder).select("file", "first_token")
    partitioned_by_shard = manifest.repartitionByRange(
        max(1, manifest.count()), "first_token"
    )
    return partitioned_by_shard.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )


class ShardReader:
    """Random-access reader for one token file. Only its indexes are held in memory."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        self._file = filesystem.open_input_file(path)
        footer_offset = self._file.size() - _FOOTER_DTYPE.itemsize
        if (
            footer_offset < 0
            or (footer := self._read(footer_offset, _FOOTER_DTYPE, 1)[0])["magic"]
            != _MAGIC
        ):
            raise ValueError(f"{uri} is not a complete token file")
        self._block_starts = self._read(
            footer["index_at"], np.dtype("<i8"), footer["n_blocks"] + 1
        )
        self.documents = self._read(
            footer["index_at"] + self._block_starts.nbytes,
            _DOCUMENT_DTYPE,
            footer["n_documents"],
        )
        self.n_tokens = int(self.documents["n_tokens"].sum())

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the shard's token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"the shard has {self.n_tokens} tokens")
        first_block, n_skipped = divmod(start, pfor.BLOCK_SIZE)
        offsets = self._block_starts[
            first_block : (stop + pfor.BLOCK_SIZE - 1) // pfor.BLOCK_SIZE + 1
        ]
        data = self._read(offsets[0], np.dtype("u1"), offsets[-1] - offsets[0])
        return pfor.decode(data, offsets[:-1] - offsets[0])[
            n_skipped : n_skipped + stop - start
        ]

    def batches(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches of about a million tokens, with ``start`` offset by ``first_token``."""
        offsets = np.append(0, np.cumsum(self.documents["n_tokens"]))
        batch_starts = np.unique(offsets[1:] // _TOKENS_PER_BATCH, return_index=True)[1]
        for start, stop in pairwise([*batch_starts, len(self.documents)]):
            batch_docs = self.documents[start:stop]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        batch_docs["doc_id"].copy(), mask=~batch_docs["has_id"]
                    ),
                    "start": first_token + offsets[start:stop],
                    "n_tokens": batch_docs["n_tokens"].copy(),
                    "token_ids": serialize_token_ids(
                        self.ids(offsets[start], offsets[stop]), batch_docs["n_tokens"]
                    ),
                }
            )

    def close(self) -> None:
        self._file.close()

    def _read(self, offset: int, dtype: np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(int(count) * dtype.itemsize, int(offset)), dtype
        )


class _ShardWriter:
    """Streams blocks to a new file, buffering only the indexes and the token ids of a partial block."""

    def __init__(self, folder_uri: str, number: int, percentile: float):
        self._name = f"{uuid4().hex}.pfor"
        self._number = number
        self._percentile = percentile
        filesystem, path = _resolve_filesystem(f"{folder_uri}/{self._name}")
        self._file = filesystem.open_output_stream(path)
        self._block_starts = []
        self._documents = []
        self._waiting = np.zeros(0, np.uint32)
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        fields = [
            np.asarray(doc_ids.fill_null(0)),
            np.asarray(doc_ids.is_valid()),
            counts,
        ]
        self._documents.append(np.rec.fromarrays(fields, _DOCUMENT_DTYPE))
        self.n_tokens += len(ids)
        ids = np.concatenate([self._waiting, ids])
        full_blocks, self._waiting = np.split(
            ids, [len(ids) - len(ids) % pfor.BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> pa.RecordBatch:
        """Flush buffered ids, write the indexes and footer, and return one row of shard metadata."""
        self._write_blocks(self._waiting)
        index = np.concatenate([*self._block_starts, [self._file.tell()]]).astype("<i8")
        documents = np.concatenate(self._documents)
        footer = np.array(
            [(index[-1], len(index) - 1, len(documents), _MAGIC)], _FOOTER_DTYPE
        )
        with self._file:
            self._file.write(index.tobytes() + documents.tobytes() + footer.tobytes())
            n_bytes = self._file.tell()
        return pa.record_batch(
            {
                "file": [self._name],
                "first_doc_id": pa.array(
                    documents["doc_id"][:1].copy(), mask=~documents["has_id"][:1]
                ),
                "number": pa.array([self._number], pa.int32()),
                "n_documents": [len(documents)],
                "n_tokens": [self.n_tokens],
                "n_bytes": [n_bytes],
            }
        )

    def _write_blocks(self, ids: np.ndarray) -> None:
        data, starts = pfor.encode(ids, self._percentile)
        self._block_starts.append(self._file.tell() + starts)
        self._file.write(data)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
