"""Tests for tokenization and sequence packing: lossless round trips, capacity limits and packing efficiency."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC

from navlake.llm.packing import (
    Capacity,
    assemble_sequences,
    pack_documents,
    vector_best_fit,
)
from navlake.llm.queries import tokenizer_file
from navlake.llm.tokenizing import TextEncoder
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_on_full_texts(name, monkeypatch):
    monkeypatch.setattr("navlake.llm.tokenizing._MEMORY_BYTES", 20_000)
    path = Path(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(str(path))
    encoder = TextEncoder(path.read_text("utf-8"))
    fragments = [
        "ab",
        "Cd",
        ".",
        ",",
        "'s",
        "'",
        "7",
        " ",
        " ",
        " ",
        "\n",
        " ",
        "é",
        "́",
        "ΟΔΟΣ",
        "İ",
        "\x00",
    ]
    fragments += [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "J̌",
        "語",
        "\x1c",
        "\x85",
        "long" * 20,
        "##",
        "!",
        "&",
    ]
    rng = random.Random(0)
    for _ in range(40):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(25)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("change", ["none", "keeps case", "added word"])
def test_encoder_matches_tokenizer_across_characters_and_configs(change):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    if change == "keeps case":
        tokenizer.normalizer = NFC()
    elif change == "added word":
        tokenizer.add_special_tokens(["Ka"])
    texts = [f"{char} Ka{char} {char}{char}mi." for char in map(chr, range(0x500))]
    ids, offsets = TextEncoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_best_fit_assigns_chunk_to_fullest_sequence_with_room():
    sequence_ids, utilization = vector_best_fit(
        np.array([12, 9, 9, 2]), Capacity(tokens=20)
    )
    assert (sequence_ids.tolist(), utilization.tolist()) == ([0, 1, 1, 1], [0.6, 1.0])


ATTENTION_LIMITED_CAPACITY = Capacity(100, attention=0.25)


def capacity_utilization(capacity):
    lengths = np.random.default_rng(0).integers(1, 51, 2000)
    sequence_ids, _ = vector_best_fit(lengths, capacity)
    return (
        np.array([np.bincount(sequence_ids, lengths**power) for power in (1, 0, 2)])
        / capacity.limits()[:, None]
    )


@pytest.mark.parametrize(
    "capacity",
    [Capacity(100), Capacity(100, 2), Capacity(100, 4), ATTENTION_LIMITED_CAPACITY],
)
def test_no_capacity_is_exceeded(capacity):
    assert capacity_utilization(capacity).max() <= 1


@pytest.mark.parametrize(
    "capacity",
    [
        Capacity(100),
        Capacity(100, 2),
        Capacity(100, 4),
        pytest.param(
            ATTENTION_LIMITED_CAPACITY,
            marks=pytest.mark.xfail(
                strict=True, reason="Best-fit reaches 96.8 % here."
            ),
        ),
    ],
)
def test_bottleneck_capacity_has_high_utilization(capacity):
    assert capacity_utilization(capacity).mean(axis=1).max() > 0.97


def test_chunk_exceeding_attention_capacity_gets_own_sequence():
    assert vector_best_fit(np.array([9, 1, 1]), Capacity(10, attention=0.5))[
        0
    ].tolist() == [0, 1, 1]


def test_packing_round_trips_with_near_minimal_sequence_count(spark):
    rows = edge_case_rows() + [
        (100 + n, generate_text(n, n * 7 % 90)) for n in range(300)
    ]
    docs = with_clashing_columns(
        documents(spark, rows, partitions=16), "piece", "ids", "offset"
    )
    packed_df = pack_documents(
        docs, tokenizer_file(), 1, Capacity(tokens=512), pool_tokens=20_000
    )
    chunks = packed_df.collect()
    sequences = defaultdict(list)
    tokenizer = Tokenizer.from_file(tokenizer_file())

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.update(
            (doc_id, n // 512, n, ids[n : n + 512].tobytes())
            for n in range(0, len(ids), 512)
        )
    assert (
        Counter(
            (chunk.doc_id, chunk.piece, chunk.start, bytes(chunk.ids))
            for chunk in chunks
        )
        == expected
    )

    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (chunk.offset, chunk.length) == (
            sum(map(len, sequences[chunk.sequence_id])) / 4,
            len(chunk.ids) / 4,
        )
        assert chunk.offset + chunk.length <= 512
        sequences[chunk.sequence_id].append(bytes(chunk.ids))
    assert len(sequences) <= sum(chunk.length for chunk in chunks) / 512 + 3
    assembled = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        sequence_id: b"".join(parts) for sequence_id, parts in sequences.items()
    }


def test_tiny_documents_are_packed_densely(spark):
    docs = documents(spark, [(n, "a" * (n % 2)) for n in range(8000)], partitions=4)
    sizes = (
        pack_documents(docs, tokenizer_file(), 1)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert (
        len(sizes) == 3
        and sum(size for _, size in sizes) == 12_000
        and max(size for _, size in sizes) <= 4096
    )


def test_exact_fit_document_is_not_split_and_empty_input_returns_no_rows(spark):
    packed_df = pack_documents(
        documents(spark, [(1, "a " * 7), (2, "a " * 8)]),
        tokenizer_file(),
        1,
        Capacity(8),
    )
    assert sorted(
        map(tuple, packed_df.select("doc_id", "piece", "length").collect())
    ) == [(1, 0, 8), (2, 0, 8), (2, 1, 1)]
    assert pack_documents(documents(spark, []), tokenizer_file(), 1).count() == 0
