"""Tests that each stage's output propagates to the packed sequences. Injected texts are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from erario.llm.tokenizing import default_tokenizer_file
from tests.support.tables import read_input_rows


def read_stage_outputs(output_dir):
    return [pq.read_table(output_dir / name) for name, _ in corpus_pipeline.STAGES]


def test_filters_or_redacts_injected_documents_and_keeps_clean_ones(
    spark, sample_dir, tmp_path
):
    source_rows = read_input_rows(sample_dir, "documents")
    longest_doc = max(source_rows, key=lambda row: row["n_chars"])
    injected_texts = {
        9001: "404 -- 500",
        9002: longest_doc["text"],
        9003: longest_doc["text"] + " and a new end",
        9004: "the one to write to is ana@example.org and that is it",
    }
    rows = source_rows + [
        dict(longest_doc, doc_id=doc_id, text=text, n_chars=len(text))
        for doc_id, text in injected_texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    sequences = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    tables = read_stage_outputs(tmp_path / "out")[:-1]
    assert all(table.column_names == list(longest_doc) for table in tables)
    identified, deduplicated, redacted, mixed = (
        Counter(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
        for table in tables
    )
    assert set(identified) == {
        (row["doc_id"], row["text"]) for row in rows if row["doc_id"] != 9001
    }
    assert deduplicated < identified and {doc_id for doc_id, _ in deduplicated} & set(
        injected_texts
    ) == {9004}
    assert len(deduplicated) > 0.8 * len(source_rows)
    assert (9004, "the one to write to is <EMAIL> and that is it") in redacted
    assert len(redacted) == len(deduplicated) and all(
        "<" in text for _, text in redacted - deduplicated
    )
    assert set(mixed) < set(redacted) and max(mixed.values()) == 3

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    packed_token_counts = Counter()
    for sequence in sequences:
        packed_token_counts.update(sequence.input_ids[: sequence.n_tokens])
    encoded = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for _, text in mixed.elements()
    )
    assert packed_token_counts == Counter(
        token for ids in encoded for token in [*ids, 1]
    )


@pytest.mark.parametrize("corpus", ["odd_docs", "no_docs"])
def test_handles_edge_case_and_empty_tables(spark, request, tmp_path, corpus):
    docs_df = request.getfixturevalue(corpus)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    sequences = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert all(
        table.column_names == docs_df.columns
        for table in read_stage_outputs(tmp_path / "out")[:-1]
    )
    packed_doc_ids = {doc_id for sequence in sequences for doc_id in sequence.doc_ids}
    assert packed_doc_ids == ({1, 6, -7, None} if corpus == "odd_docs" else set())
