import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from namesake.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from namesake.llm.token_files import read_token_files, write_token_files
from namesake.llm.tokens import TokenEncoder, tokenizer_file
from tests.llm.texts import EDGE_CASE_ROWS, make_prose, records, table, tokenize_texts
from tests.support import configured

ROWS = [(n * 7 % 100, make_prose(n, 20)) for n in range(100)] + EDGE_CASE_ROWS
CONTENTS = [b"first" * 50, b"", bytes(range(256))]


@pytest.fixture(scope="module")
def encoder() -> TokenEncoder:
    return TokenEncoder(tokenizer_file("word_bpe_49k.json"), end_id=1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, encoder) -> str:
    path = tmp_path_factory.mktemp("token files")
    # Simulate a partial file left behind by a failed task.
    (path / "tokens-0000000-00000-lost.zst").write_bytes(b"half a file")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        write_token_files(table(spark, ROWS), str(path), encoder, file_bytes=600)
    return str(path)


def test_documents_round_trip_in_id_order_with_offsets(spark, folder):
    stored = sorted(
        records(read_token_files(spark, folder)), key=lambda row: row["start"]
    )
    encoded = tokenize_texts("word_bpe_49k.json", [text for _, text in ROWS], 1)
    expected = Counter((doc_id, tuple(ids)) for (doc_id, _), ids in zip(ROWS, encoded))
    assert Counter((row["doc_id"], tuple(row["ids"])) for row in stored) == expected

    ids = [row["doc_id"] for row in stored]
    assert ids == [None, None, *sorted(ids[2:])]
    token_counts = [len(row["ids"]) for row in stored]
    assert [row["n_tokens"] for row in stored] == token_counts
    assert [row["start"] for row in stored] == np.cumsum(
        [0, *token_counts[:-1]]
    ).tolist()
    assert all(
        row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4")) for row in stored
    )


def test_reads_selected_documents_by_id(spark, folder):
    doc_ids = [3, 4, 6, 9008, 123456]
    expected = records(
        read_token_files(spark, folder).filter(F.col("doc_id").isin(doc_ids))
    )
    actual = records(read_token_files(spark, folder, doc_ids))
    assert len(actual) == 6
    assert sorted(map(str, actual)) == sorted(map(str, expected))


def test_refuses_to_overwrite_completed_output(spark, folder, encoder):
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, ROWS), folder, encoder)


def test_empty_input_writes_empty_dataset(spark, work_dir, encoder):
    write_token_files(table(spark, []), work_dir, encoder)
    assert read_token_files(spark, work_dir).count() == 0


def make_seekable_file() -> bytearray:
    writer = FrameWriter(stream := pa.BufferOutputStream(), level=1)
    for content in CONTENTS:
        writer.add(content)
    writer.finish(b"a note")
    return bytearray(stream.getvalue())


def test_standard_zstd_decompressor_reads_entire_file():
    reader = zstandard.ZstdDecompressor().stream_reader(
        make_seekable_file(), read_across_frames=True
    )
    assert reader.read() == b"".join(CONTENTS)


def test_corruption_is_detected_and_isolated_to_affected_frame():
    data = make_seekable_file()
    # Simulate corruption: first a single flipped bit, then a truncated file.
    data[data.index(bytes(range(100, 110)))] ^= 1
    reader = FrameReader(pa.BufferReader(data))
    assert (reader.read(0, 2), reader.note()) == (CONTENTS[:2], b"a note")
    with pytest.raises(CorruptFileError):
        reader.read(2, 3)
    with pytest.raises(CorruptFileError):
        FrameReader(pa.BufferReader(data[:-1]))
