import io
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rigsight.llm import encoding
from rigsight.llm.encoding import Encoder
from rigsight.llm.seekable import FrameReader, FrameWriter
from rigsight.llm.token_store import read_tokens, write_tokens
from rigsight.workspace import Output
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    make_documents_df,
    generate_text,
    with_extra_columns,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\x1f",
    "'s",
    "'",
    "a",
    "The",
    "é",
    "1",
    "...",
    "😀",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [",", "×", "\u0301", "\u0085", "\r", "x", " y"]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_file(request.param)
    return Encoder(Path(path).read_text("utf-8")), Tokenizer.from_file(path)


def assert_same_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_tokenization(encoders, texts):
    assert_same_ids(encoders, texts)


def test_encoding_stays_correct_after_word_cache_reset(encoders, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 20)
    for seed in range(4):
        assert_same_ids(encoders, [generate_text(seed, 30)])


def test_frames_decode_independently_and_corruption_is_detected():
    stream = io.BytesIO()
    payloads = [b"first", bytes(range(200)), b"third" * 99]
    writer = FrameWriter(stream)
    assert [writer.append(payload) for payload in payloads] == [0, 1, 2]
    writer.finish()
    compressed = stream.getvalue()
    assert zstandard.ZstdDecompressor().stream_reader(
        compressed, read_across_frames=True
    ).read() == b"".join(payloads)

    # Simulate corruption: one modified byte in the second frame, then truncated files.
    corrupt_reader = FrameReader(
        io.BytesIO(compressed.replace(bytes([100, 101, 102]), bytes([100, 0, 102])))
    )
    assert (
        corrupt_reader.payload(2) == payloads[2]
        and corrupt_reader.payload(0) == payloads[0]
    )
    with pytest.raises(ValueError, match="checksum"):
        corrupt_reader.payload(1)
    for truncated in (compressed[:-3], compressed[3:], b""):
        with pytest.raises(ValueError, match="seek table"):
            FrameReader(io.BytesIO(truncated))


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_round_trip(spark, tmp_path, end_id):
    rows = [
        make_document(i * 7 % 101, generate_text(i, i)) for i in range(101)
    ] + EDGE_CASE_ROWS
    output = Output(spark, tmp_path / "a store")
    tokenizer = Tokenizer.from_file(tokenizer_file())
    manifest_df = write_tokens(
        with_extra_columns(make_documents_df(spark, rows), "file_no"),
        output,
        tokenizer_file(),
        end_id,
        4,
    )
    stored_rows = read_tokens(spark, output.folder).orderBy("start").collect()

    assert manifest_df.count() == 4
    assert [row.doc_id for row in stored_rows] == sorted(
        row[0] for row in rows if row[0] is not None
    ) + [None]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0] + [row.n_tokens for row in stored_rows[:-1]]
    ).tolist()
    expected = [
        (
            row[0],
            tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [end_id],
        )
        for row in rows
    ]
    assert sorted(((row.doc_id, row.ids) for row in stored_rows), key=str) == sorted(
        expected, key=str
    )

    lookup_ids_df = spark.createDataFrame([(7,), (7,), (123_456,)], "doc_id bigint")
    (fetched_row,) = read_tokens(
        spark, output.folder, lookup_ids_df, packed=True
    ).collect()
    assert np.frombuffer(fetched_row.ids, "<u4").tolist() == dict(expected)[7]


def test_rerun_overwrites_store_even_with_empty_input(spark, tmp_path):
    output = Output(spark, tmp_path)
    write_tokens(
        make_documents_df(spark, [make_document(1, "old")]), output, tokenizer_file()
    )
    write_tokens(make_documents_df(spark, []), output, tokenizer_file())
    assert read_tokens(spark, output.folder).isEmpty()
