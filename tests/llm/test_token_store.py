from __future__ import annotations

import os
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plaudit.llm import queries, token_store
from plaudit.llm.kernels.addressable_codes import AddressableCodes, encode
from plaudit.llm.kernels.tokenizing import Encoder
from plaudit.llm.token_store import Shard, read_documents, read_tokens, write_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    create_partitioned_df,
)

TEXT_FRAGMENTS = [
    *"aZ9 \n\t\v.,'!<|>=sΣİ\u0301\u0338\u00a0\u2003\x1c\x85😀",
    "'ll",
    "<|endoftext|>",
    "ᄀ",
    "ᅡ",
]


def get_tokenizer_path(filename=queries.TOKENIZER_FILENAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))


@pytest.mark.parametrize(
    "n_values, n_distinct",
    [(0, 1), (1, 1), (257, 256), (70_001, 5000), (300_000, 200_000)],
)
def test_codes_round_trip_with_sequential_and_random_access(n_values, n_distinct):
    rng = np.random.default_rng(3)
    values = rng.integers(n_distinct, size=n_values).astype(np.uint32)
    codes = AddressableCodes(encode(values))
    positions = rng.permutation(n_values)
    assert np.array_equal(codes.decode(), values)
    assert np.array_equal(codes.at(positions), values[positions])
    with pytest.raises(IndexError):
        codes.at([n_values])


def test_skewed_ids_compress_to_under_two_bytes_each():
    values = (50_000 - np.random.default_rng(4).zipf(1.3, 200_000) % 50_000).astype(
        np.uint32
    )
    assert sum(section.nbytes for section in encode(values)) < 1.6 * len(values)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()))
    actual = [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_round_trip_over_many_shards(spark, tmp_path, set_conf, name):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(5)
    store_dir = str(tmp_path / "a store")
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(generate_random_words(rng, n_words))
            for n_words in [*range(60), 40_000]
        ),
    ]
    rows = [(7 * i - 20, text, None) for i, text in enumerate(texts)]
    rows = [
        *sorted(rows + rows[10:12] * 3, key=lambda row: row[0]),
        (None, "no id", None),
    ]
    write_tokens(
        create_partitioned_df(spark, rng.sample(rows, len(rows))),
        store_dir,
        get_tokenizer_path(name),
        shard_tokens=300,
    )

    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    token_ids = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text, _ in rows
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for row, offset, doc_tokens in zip(rows, offsets, token_ids)
    ]
    # Simulate an orphaned partial file from a failed task.
    Path(store_dir, "shards", "00000000-000000-abandoned.dac").write_bytes(
        b"half a file"
    )
    assert (
        list(map(tuple, read_documents(spark, store_dir).orderBy("start").collect()))
        == expected
    )

    token_stream = np.concatenate(token_ids)
    manifest = spark.read.parquet(f"{store_dir}/manifest").collect()
    assert len(manifest) > 10
    for entry in manifest:
        positions = np.array([0, entry.n_tokens // 2, entry.n_tokens - 1])
        shard = Shard(Path(store_dir, "shards", entry.file).as_uri())
        assert np.array_equal(
            shard.tokens.at(positions), token_stream[entry.start + positions]
        )


def test_token_lookup_reads_only_required_shards(
    spark, tmp_path, monkeypatch, tokenizer
):
    monkeypatch.setattr(token_store, "_STRETCH_BITS", 6)
    rng = Random(6)
    store_dir = str(tmp_path / "store")
    texts = [
        " ".join(generate_random_words(rng, n_words))
        for n_words in [*range(30), 400, 3]
    ]
    write_tokens(
        documents(spark, texts), store_dir, get_tokenizer_path(), shard_tokens=40
    )
    token_stream = [
        token
        for text in texts
        for token in [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    ]

    skipped_shard = (
        spark.read.parquet(f"{store_dir}/manifest").orderBy("start").collect()[3]
    )
    # Corrupt this shard so that the test fails if it is read.
    Path(store_dir, "shards", skipped_shard.file).write_bytes(b"not a shard")
    valid_positions = [
        position
        for position in range(len(token_stream))
        if not 0 <= position - skipped_shard.start < skipped_shard.n_tokens
    ]
    positions_df = create_partitioned_df(
        spark,
        zip([*valid_positions, *[0] * 500, None, -1, len(token_stream), 1 << 62]),
        "position long",
    )
    assert sorted(map(tuple, read_tokens(positions_df, store_dir).collect())) == [
        (offset, token_stream[offset]) for offset in valid_positions
    ]


def test_empty_table_creates_empty_store_that_rejects_overwrite(spark, tmp_path):
    write_tokens(
        documents(spark, []), store_dir := str(tmp_path / "store"), get_tokenizer_path()
    )
    assert read_documents(spark, store_dir).collect() == []
    assert (
        read_tokens(
            create_partitioned_df(spark, [(0,)], "position long"), store_dir
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, ["text"]), store_dir, get_tokenizer_path())


def test_query_matches_reference_tokenizer(spark, small_dir, tokenizer):
    docs = sorted(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    token_ids = [
        np.array([*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1], "<u4")
        for doc in docs
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc.doc_id, offset, len(doc_tokens), zlib.crc32(doc_tokens))
        for doc, offset, doc_tokens in zip(docs, offsets, token_ids)
    ]
    assert sorted(map(tuple, queries.token_ids(spark, small_dir).collect())) == expected
