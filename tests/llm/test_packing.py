"""Tests that packed sequences contain exactly the tokenizer's token IDs, with little padding."""

import os
import random
import re
import zlib
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from erario.llm import jobs, tokenizing
from erario.llm.packing import SequencePacker, first_fit
from erario.llm.tokenizing import Encoder, default_tokenizer_file
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, to_sorted_tuples
from tests.support.tables import read_input_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_tournament_tree_first_fit_matches_linear_scan():
    rng = random.Random(15)
    for count in (1, 2, 3, 64, 65, 500):
        lengths, bin_loads, expected = (
            [rng.randint(1, 20) for _ in range(count)],
            [0] * count,
            [],
        )
        for length in lengths:
            bin_index = next(
                i for i, load in enumerate(bin_loads) if load + length <= 20
            )
            expected.append((bin_index, bin_loads[bin_index]))
            bin_loads[bin_index] += length
        assert first_fit(lengths, 20) == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 100)
    rng = random.Random(16)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = [
        *"  \n\n\t\r.,'s1é文\x00\x1c\x85\xa0  　\U0001f98a",
        "the",
        "<|endoftext|>",
    ]
    encoder = Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    for batch_size in (2000, 2000, 1):
        texts = ["".join(rng.choices(fragments, k=i % 15)) for i in range(batch_size)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_alphabetic_words_skip_pre_tokenization_and_tokenizer_is_cached(
    monkeypatch, ids_of
):
    letters = re.findall(f"[{tokenizing.LETTERS}]", "".join(map(chr, range(0xD800))))
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    pre_tokenizer_inputs = []
    assert len(tokenizer.pre_tokenizer.pre_tokenize_str("".join(letters))) == 1
    original_all_ids = tokenizing._all_ids

    def spy_all_ids(tokenizer, inputs, is_pretokenized):
        inputs = list(inputs)
        pre_tokenizer_inputs.extend(
            word for words in inputs if tokenizer.pre_tokenizer for word in words
        )
        return original_all_ids(tokenizer, inputs, is_pretokenized)

    monkeypatch.setattr(tokenizing, "_all_ids", spy_all_ids)
    monkeypatch.setattr(tokenizing, "_loaded", Mock(wraps=tokenizing._loaded))
    text = " ".join(f"a{letter}ing" for letter in letters) + " it's"
    for encoder in [
        Encoder(default_tokenizer_file()),
        Encoder(default_tokenizer_file()),
    ] * 2:
        assert encoder.encode(pa.array([text]))[0].tolist() + [1] == ids_of(text)
    assert pre_tokenizer_inputs == [" it's"] * 2
    assert tokenizing._loaded.call_count == 2


def test_edge_case_documents_round_trip_through_padded_sequences(odd_docs, ids_of):
    packer = SequencePacker(end_id=1, capacity=96, pad_id=7, pieces_per_group=999)
    chunks = []
    for row in packer.pack(odd_docs).collect():
        padded_length = row.n_tokens if row.n_tokens.bit_count() == 1 else 96
        *parts, padding = np.split(row.input_ids, np.cumsum(row.lengths))
        assert padding.tolist() == [7] * (padded_length - row.n_tokens)
        chunks += zip(row.doc_ids, row.starts, (part.tolist() for part in parts))
    encoded = [(doc_id, ids_of(text)) for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = [
        (doc_id, start, ids[start : start + 96])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 96)
    ]
    assert to_sorted_tuples(chunks) == to_sorted_tuples(expected)


def test_power_of_two_length_sequence_is_not_padded(spark):
    assert (
        len(
            SequencePacker(end_id=1)
            .pack(create_documents_df(spark, ["a a a"]))
            .first()
            .input_ids
        )
        == 4
    )


def test_grouped_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(17)
    docs_df = create_documents_df(
        spark, [" a" * int(rng.lognormvariate(3.5, 1)) for _ in range(4000)]
    )
    packer = SequencePacker(end_id=1, capacity=128, pieces_per_group=1500)
    rows = packer.place(docs_df).collect()
    sequence_ids = {row.sequence_id for row in rows}
    assert len({sequence_id >> 32 for sequence_id in sequence_ids}) > 3
    assert sum(row.length for row in rows) > 0.99 * 128 * len(sequence_ids)
    assert to_sorted_tuples(packer.place(docs_df.repartition(3))) == to_sorted_tuples(
        rows
    )


def test_empty_input_returns_no_rows(no_docs):
    assert SequencePacker(end_id=1).pack(no_docs).isEmpty()


def test_report_covers_every_token_once_without_gaps(spark, sample_dir, ids_of):
    tokens_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_input_rows(sample_dir, "documents")
    }
    rows = jobs.packed_pieces(spark, sample_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.start):
        chunk = np.array(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert (row.start, row.ids_crc32) == (
            doc_offsets[row.doc_id],
            zlib.crc32(chunk),
        )
        assert row.doc_tokens == len(tokens_by_doc[row.doc_id])
        doc_offsets[row.doc_id] += row.length
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_offsets[row.sequence_id]
        sequence_offsets[row.sequence_id] += row.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_offsets.values()) == 2048
