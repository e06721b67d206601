import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from macropanel.llm import encoding
from macropanel.llm.queries import token_output
from macropanel.llm.token_files import (
    compress_planes,
    decompress_planes,
    read_index,
    read_token_range,
    read_tokens,
    write_tokens,
)
from tests.llm.corpora import collect_by_doc_id, make_df, make_edge_case_rows


def reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_token_output_matches_reference_tokenizer_on_sample(
    spark, sample, sample_dir, tokenizer_file
):
    sorted_rows = sorted(sample, key=lambda row: row["doc_id"])
    expected = {}
    start = 0
    for row, ids in zip(
        sorted_rows,
        reference_token_ids(tokenizer_file, [row["text"] for row in sorted_rows]),
    ):
        expected[row["doc_id"]] = (
            start,
            len(ids) + 1,
            zlib.crc32(np.array([*ids, 1], "<u4").tobytes()),
        )
        start += len(ids) + 1
    assert (
        collect_by_doc_id(
            token_output(spark, sample_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


def test_small_chunks_round_trip_edge_case_rows_and_support_random_access(
    spark, tokenizer_file, tmp_path
):
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "tokens")
    eos_id = 70_000
    write_tokens(
        make_df(spark, rows), output_dir, tokenizer_file, eos_id, chunk_ids=1_000
    )
    result = sorted(read_tokens(spark, output_dir).collect(), key=lambda row: row.start)
    doc_tokens = [np.frombuffer(row.ids, "<u4").tolist() for row in result]
    reference_ids = reference_token_ids(tokenizer_file, [row[1] for row in rows])
    expected = [(row[0] or 0, [*ids, eos_id]) for row, ids in zip(rows, reference_ids)]
    assert sorted(zip([row.doc_id or 0 for row in result], doc_tokens)) == sorted(
        expected
    )
    assert [row.doc_id or 0 for row in result] == sorted(row[0] or 0 for row in rows)
    assert [row.start for row in result] == np.cumsum([0, *map(len, doc_tokens)])[
        :-1
    ].tolist()

    stream = sum(doc_tokens, [])
    index = sorted(
        read_index(spark, output_dir).collect(), key=lambda entry: entry.start
    )
    assert all(
        entry.n_ids == 1_000
        for entry, next_entry in zip(index, index[1:])
        if entry.shard == next_entry.shard
    )
    assert sum(entry.stored_bytes for entry in index) < 2 * len(stream)
    for start, stop in [(300, 2_100), (len(stream) - 5, len(stream) + 5)]:
        assert (
            read_token_range(spark, output_dir, start, stop).tolist()
            == stream[start:stop]
        )


def test_handles_empty_input(spark, tokenizer_file, tmp_path):
    write_tokens(make_df(spark, []), str(tmp_path / "tokens"), tokenizer_file, 1)
    assert read_tokens(spark, str(tmp_path / "tokens")).collect() == []


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_does_not_change_token_ids(name, by_word, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_BYTES", 30_000)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(2)
    fragments = [
        *" \t\n\x0b\x0c\r\x1c\x85\u00a0\u2003\u0301\u030c\x00aJΣİß😀1.,'",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    encoder = encoding.TextEncoder(tokenizer_path)
    assert encoder.by_word == by_word
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(100)
        ]
        ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == reference_token_ids(tokenizer_path, texts)


@pytest.mark.parametrize("width", [1, 2, 3, 4])
def test_byte_planes_round_trip_and_detect_corruption(width):
    ids = np.random.default_rng(width).integers(0, 256**width, 1_000, dtype=np.uint32)
    planes = compress_planes(ids, width)
    assert len(planes) == width and np.array_equal(decompress_planes(planes), ids)
    # Flip one bit to simulate corruption.
    corrupted_plane = planes[0][:50] + bytes([planes[0][50] ^ 1]) + planes[0][51:]
    with pytest.raises(zstandard.ZstdError):
        decompress_planes([corrupted_plane, *planes[1:]])
