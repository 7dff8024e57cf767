"""Tests for token shards: lossless round trips, the file format and random access by document."""

import io
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from termlake.llm import queries
from termlake.llm.seekable import CorruptFile, FrameReader, FrameWriter
from termlake.llm.texts import TextArray
from termlake.llm.token_shards import (
    arrow_uri,
    open_token_shards,
    read_all_tokens,
    read_tokens,
    write_token_shards,
)
from termlake.llm.tokenizing import Encoder
from tests.llm.corpora import (
    assert_same_rows,
    create_corpus_df,
    write_documents_table,
    edge_case_rows,
    generate_text,
    sample_rows,
)
from tests.support import create_df

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
TOKENIZER.encode_special_tokens = True
ENCODER = Encoder(Path(TOKENIZER_FILE).read_text("utf-8"))

FRAGMENTS = [
    *" \n\t\r\x1c\x85   　aZ7.,!'é字😀\x00",
    " ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def encode_with_eos(text, end_id=0):
    return np.array(
        [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    )


def build_seekable_file(*payloads):
    sink = pa.BufferOutputStream()
    writer = FrameWriter(sink)
    for payload in payloads:
        writer.add(payload)
    writer.finish(b"a note")
    return sink.getvalue().to_pybytes()


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(texts):
    assert ENCODER.encode(TextArray.of(pa.array(texts))).to_pylist() == [
        encode_with_eos(text)[:-1].tolist() for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        "utf-8"
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert Encoder(tokenizer_json).encode(
        TextArray.of(pa.array(["Two  Words", None]))
    ).to_pylist() == [expected, []]


def test_report_matches_per_document_encoding(spark, tmp_path):
    rows = sample_rows() + edge_case_rows()
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    encoded = [encode_with_eos(text) for _, text in sorted_rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(sorted_rows, starts, encoded)
    ]
    assert_same_rows(
        queries.token_files(spark, write_documents_table(spark, tmp_path, rows)),
        expected,
    )


def test_reads_only_requested_frames_and_ignores_orphan_files(spark, tmp_path):
    output_dir = tmp_path / "with space"
    rows = [(2 * i, generate_text(i, 50)) for i in range(60)]
    write_token_shards(
        create_corpus_df(spark, rows),
        str(output_dir),
        TOKENIZER_FILE,
        end_id=70_000,
        shard_bytes=8000,
    )
    dataset = open_token_shards(spark, str(output_dir))
    assert (dataset.id_type, len(dataset.shards)) == ("<u4", 3)

    all_rows = read_all_tokens(spark, dataset).orderBy("doc_id").collect()
    assert [row.start for row in all_rows] == [
        0,
        *accumulate(len(encode_with_eos(text)) for _, text in rows[:-1]),
    ]

    # Corrupt the first document and simulate an orphan file left by a failed task attempt.
    first_shard = output_dir / dataset.shards[0].name
    first_shard.write_bytes(
        first_shard.read_bytes()[:30] + b"garbage" + first_shard.read_bytes()[37:]
    )
    (output_dir / "tokens-stray.zst").write_bytes(b"half a file")

    requested_ids_df = create_df(
        spark,
        "doc_id long",
        *[(doc_id,) for doc_id in (2, 4, 4, 8, 61, 62, 118, 500, -1, None)],
    )
    expected = [
        (doc_id, encode_with_eos(text, 70_000).tobytes())
        for doc_id, text in rows
        if doc_id in (2, 4, 8, 62, 118)
    ]
    assert_same_rows(
        read_tokens(dataset, requested_ids_df).select("doc_id", "ids"), expected
    )
    with pytest.raises(PythonException, match="CorruptFile"):
        read_all_tokens(spark, dataset).collect()
    with pytest.raises(FileExistsError):
        write_token_shards(
            create_corpus_df(spark, rows), str(output_dir), TOKENIZER_FILE
        )


def test_shard_size_grows_to_respect_max_shards(spark, tmp_path):
    output_dir = str(tmp_path / "50% of é?")
    rows = [(i, generate_text(i, 50)) for i in range(40)]
    dataset = write_token_shards(
        create_corpus_df(spark, rows),
        output_dir,
        TOKENIZER_FILE,
        shard_bytes=100,
        max_shards=2,
    )
    assert len(dataset.shards) == 2
    expected = [(doc_id, encode_with_eos(text).tobytes()) for doc_id, text in rows]
    assert_same_rows(read_all_tokens(spark, dataset).select("doc_id", "ids"), expected)


@pytest.mark.parametrize(
    ("path", "uri"),
    [
        ("s3a://bucket/run 1/shard", "s3://bucket/run%201/shard"),
        ("hdfs://host:8020/50%/shard", "hdfs://host:8020/50%25/shard"),
        ("abfss://container@account/shard", "abfss://container@account/shard"),
    ],
)
def test_converts_hadoop_paths_to_arrow_uris(path, uri):
    assert arrow_uri(path) == uri


def test_standard_zstd_decoder_reads_seekable_file():
    file_bytes = build_seekable_file(b"one", b"", b"three" * 99)
    decoder = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(file_bytes), read_across_frames=True
    )
    assert decoder.read() == b"one" + b"three" * 99
    assert file_bytes[-9:] == bytes.fromhex("04000000 80 b1ea928f")
    reader = FrameReader(pa.BufferReader(file_bytes))
    assert (reader.note, reader.read(1, 3)) == (b"a note", [b"", b"three" * 99])


def test_frame_reader_detects_corruption():
    file_bytes = build_seekable_file(b"one", b"two")
    for corrupted in (
        b"",
        file_bytes[:-1],
        file_bytes[1:],
        file_bytes.replace(b"two", b"twa"),
        file_bytes.replace(b"note", b"nose"),
    ):
        with pytest.raises(CorruptFile):
            FrameReader(pa.BufferReader(corrupted)).read(0, 2)
