"""Store a corpus as compressed token ids, with random access to individual documents.

The output directory contains seekable Zstandard files and a Parquet `manifest` listing them. Each
document is one frame of 16- or 32-bit little-endian token ids. Each file's metadata frame lists its
document ids. Only files in the manifest are read, so orphaned files from failed or retried tasks
are ignored.
"""

import functools
import itertools
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from namesake.llm.corpus import select_id_and_text
from namesake.llm.ragged import (
    as_lists,
    lengths_to_offsets,
    find_runs,
    slices_by_weight,
)
from namesake.llm.seekable import FrameReader, FrameWriter
from namesake.llm.shared import SharedBroadcast, resolve_filesystem
from namesake.llm.tokens import TokenEncoder
from namesake.llm.words import split_batches
from namesake.runtime import parallelism
from namesake.sources import files

_FILE_SCHEMA = (
    "file string, id_bytes bigint, n_documents bigint, n_tokens bigint, "
    "min_doc_id bigint, max_doc_id bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
_READ_BYTES = 4 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: TokenEncoder,
    file_bytes: int = 256 << 20,
    level: int = 1,
) -> None:
    """Tokenize all documents and write them, sorted by `doc_id`, to a new shared directory.

    A null or empty text produces a frame containing only the end-of-text token. Null ids sort
    first, and rows with duplicate ids are all written consecutively. The writer rolls over to a new
    file once the current one reaches `file_bytes`.
    """
    spark = documents.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    write_partition = functools.partial(
        _write_range,
        folder=folder,
        encoder=SharedBroadcast(spark, encoder),
        file_bytes=file_bytes,
        level=level,
    )
    # Using the input partition id as the last range key lets a skewed id span multiple partitions.
    manifest = (
        select_id_and_text(documents)
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(parallelism(spark), "doc_id", "origin")
        .sortWithinPartitions("doc_id", "origin", F.xxhash64("text"))
        .drop("origin")
        .mapInArrow(write_partition, _FILE_SCHEMA)
    )
    # The unpartitioned window has only one row per file, and file names sort in document order.
    token_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest.withColumn("start", token_offset).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: list[int] | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Read the stored documents. If `doc_ids` is given, fetch only the frames for those documents.

    Each row has `doc_id`, `start` (its token offset in the corpus), `n_tokens`, `ids_crc32`
    (computed over 32-bit little-endian token ids) and, if `with_ids` is true, `ids`. Unknown
    document ids are ignored, and a corrupt frame fails the job.
    """
    folder = files.qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    wanted = None if doc_ids is None else pa.array(sorted(set(doc_ids)), pa.int64())
    read_partition = functools.partial(
        _read_files, folder=folder, wanted=wanted, with_ids=with_ids
    )
    n_tasks = min(max(manifest.count(), 1), 4 * parallelism(spark))
    schema = _DOCUMENT_SCHEMA + (", ids array<int>" if with_ids else "")
    return manifest.repartition(n_tasks).mapInArrow(read_partition, schema)


def _write_range(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: SharedBroadcast[TokenEncoder],
    file_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(folder)
    remaining_batches = split_batches(batches)
    for file_index, first_batch in enumerate(remaining_batches):
        file_name = f"tokens-{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex}.zst"
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{file_name}", None, buffer_size=1 << 20
        ) as stream:
            writer = FrameWriter(stream, level)
            doc_ids, n_tokens = [], 0
            for batch in itertools.chain([first_batch], remaining_batches):
                token_ids, token_counts = encoder.value.encode(batch["text"])
                for doc_tokens in np.split(token_ids, np.cumsum(token_counts)[:-1]):
                    writer.add(doc_tokens.tobytes())
                doc_ids += batch["doc_id"].to_pylist()
                n_tokens += len(token_ids)
                if stream.tell() >= file_bytes:
                    break
            # Null ids sort first, so they can be omitted from the metadata frame.
            non_null_ids = pa.array(doc_ids, pa.int64()).drop_null()
            writer.finish(non_null_ids.to_numpy().astype("<i8").tobytes())
        yield pa.record_batch(
            {
                "file": [file_name],
                "id_bytes": [encoder.value.dtype.itemsize],
                "n_documents": [len(doc_ids)],
                "n_tokens": [n_tokens],
                "min_doc_id": [pc.min(non_null_ids)],
                "max_doc_id": [pc.max(non_null_ids)],
            }
        )


def _read_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    wanted: pa.Array | None,
    with_ids: bool,
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(folder)
    for manifest_entry in itertools.chain.from_iterable(
        batch.to_pylist() for batch in batches
    ):
        if wanted is None or _may_contain_ids(manifest_entry, wanted.to_numpy()):
            with filesystem.open_input_file(f"{path}/{manifest_entry['file']}") as file:
                yield from _read_file(
                    FrameReader(file), manifest_entry, wanted, with_ids
                )


def _may_contain_ids(manifest_entry: dict, wanted: np.ndarray) -> bool:
    min_doc_id = manifest_entry["min_doc_id"]
    max_doc_id = manifest_entry["max_doc_id"]
    if min_doc_id is None:
        return False
    return wanted.searchsorted(min_doc_id) < wanted.searchsorted(max_doc_id, "right")


def _read_file(
    reader: FrameReader, manifest_entry: dict, wanted: pa.Array | None, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    sizes = reader.content_sizes()
    n_tokens = sizes // manifest_entry["id_bytes"]
    token_offsets = manifest_entry["start"] + lengths_to_offsets(n_tokens)
    non_null_ids = pa.array(np.frombuffer(reader.note(), "<i8"))
    doc_ids = pa.concat_arrays(
        [pa.nulls(len(sizes) - len(non_null_ids), pa.int64()), non_null_ids]
    )
    selected_frames = (
        np.arange(len(sizes))
        if wanted is None
        else np.flatnonzero(pc.is_in(doc_ids, wanted))
    )

    for batch_slice in slices_by_weight(sizes[selected_frames], _READ_BYTES):
        frames = selected_frames[batch_slice]
        run_starts, run_lengths = find_runs(frames - np.arange(len(frames)))
        run_contents = map(
            reader.read, frames[run_starts], frames[run_starts] + run_lengths
        )
        content = b"".join(itertools.chain.from_iterable(run_contents))
        token_ids = np.frombuffer(content, f"<u{manifest_entry['id_bytes']}").astype(
            "<i4"
        )
        tokens_by_doc = np.split(token_ids, np.cumsum(n_tokens[frames])[:-1])
        columns = {
            "doc_id": doc_ids.take(frames),
            "start": token_offsets[frames],
            "n_tokens": n_tokens[frames],
            "ids_crc32": [zlib.crc32(doc_tokens) for doc_tokens in tokens_by_doc],
        }
        if with_ids:
            columns["ids"] = as_lists(token_ids, n_tokens[frames])
        yield pa.record_batch(columns)
