import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from harborspark.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from harborspark.llm.tokenization import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_chunk_is_assigned_to_best_fit_sequence():
    sequences, offsets = pack_best_fit(
        np.array([6, 5, 4, 3, 2]), SequenceCapacity(tokens=10)
    )
    assert (sequences.tolist(), offsets.tolist()) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8])


def test_weights_select_capacity_dimension_for_best_fit():
    lengths = np.array([9, 4, 3, 1])
    assert pack_best_fit(lengths, SequenceCapacity(10, 3, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 1, 1, 0]
    assert pack_best_fit(lengths, SequenceCapacity(10, 3, weights=(0, 1, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]


def test_all_capacity_limits_are_enforced():
    lengths = np.sort(np.random.default_rng(0).integers(1, 60, 800))[::-1]
    sequences, _ = pack_best_fit(
        lengths, SequenceCapacity(tokens=100, documents=4, attention=3600)
    )
    assert np.bincount(sequences, lengths).max() == 100
    assert np.bincount(sequences).max() == 4
    assert 3500 < np.bincount(sequences, lengths**2).max() <= 3600
    with pytest.raises(ValueError):
        pack_best_fit(np.array([61]), SequenceCapacity(tokens=100, attention=3600))


def test_only_documents_exceeding_sequence_length_are_split(spark):
    docs = documents(
        spark, [(1, " a" * 2047), (2, " a" * 2048), (3, " a" * 4095), (4, None)]
    )
    assert [tuple(row) for row in tokenize_and_chunk(docs).drop("ids").collect()] == [
        (1, 0, 0, 2048),
        (2, 0, 0, 1),
        (2, 1, 1, 2048),
        (3, 0, 0, 2048),
        (3, 1, 2048, 2048),
        (4, 0, 0, 1),
    ]


def test_packed_documents_round_trip_with_little_padding(spark):
    rng = random.Random(0)
    capacity = SequenceCapacity(tokens=256)
    texts = [generate_text(int(rng.lognormvariate(3, 1)), n) for n in range(1200)]
    chunks_df = with_conflicting_columns(
        tokenize_and_chunk(documents(spark, enumerate(texts)), capacity)
    )
    packed_df = pack_chunks(chunks_df, capacity, group_pieces=500)
    sequences = {
        r.sequence_id: np.frombuffer(r.ids, "<u4")
        for r in assemble_sequences(packed_df).collect()
    }

    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert (row.start, row.turn) == (len(tokens_by_doc[row.doc_id]), "mine")
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    encodings = Tokenizer.from_file(vocabulary_path()).encode_batch(
        texts, add_special_tokens=False
    )
    assert tokens_by_doc == {
        n: [*encoding.ids, 0] for n, encoding in enumerate(encodings)
    }

    sizes = [len(ids) for ids in sequences.values()]
    assert max(sizes) <= 256 and sum(sizes) == sum(map(len, tokens_by_doc.values()))
    assert len(sizes) <= 1.02 * math.ceil(sum(sizes) / 256)


def test_edge_case_rows_are_packed_independently_of_partitioning(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    packed = pack_chunks(tokenize_and_chunk(docs)).collect()
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert len({(row.sequence_id, row.offset) for row in packed}) == len(packed)
    assert Counter(
        pack_chunks(tokenize_and_chunk(docs.repartition(3))).collect()
    ) == Counter(packed)
    assert pack_chunks(tokenize_and_chunk(documents(spark, []))).collect() == []
