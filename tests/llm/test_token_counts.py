import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from harborspark.llm import tokenization
from harborspark.llm.token_counts import count_tokens
from harborspark.llm.tokenization import Vocabulary, vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    ".",
    ",",
    "...",
    "'s",
    "'",
    "the",
    "Z",
    "42",
    "é",
    "😀",
    "▁",
]
FRAGMENTS += [
    "\u00a0",
    "\u0085",
    "\u1680",
    "\u2003",
    "\u3000",
    "\x1c",
    "\x00",
    "<|endoftext|>",
    "</s>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30
).map("".join)


def load_reference_encoder(filename):
    if filename.endswith(".model"):
        return SentencePieceProcessor(model_file=vocabulary_path(filename)).encode
    tokenizer = Tokenizer.from_file(vocabulary_path(filename))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_and_caching_do_not_change_token_ids(spark, monkeypatch, name):
    for limit_name, value in {
        "PART_BYTES": 4,
        "BATCH_BYTES": 40,
        "REMEMBERED_WORDS": 50,
    }.items():
        monkeypatch.setattr(tokenization, limit_name, value)
    encoder = Vocabulary(spark, vocabulary_path(name)).encoder()
    reference_encode = load_reference_encoder(name)

    @settings(max_examples=300)
    @given(st.lists(st.none() | TEXT_STRATEGY, max_size=6))
    def assert_matches_reference(texts):
        batch = pa.array(["before", *texts], pa.string())[1:]
        ids = encoder.ids(batch)
        assert [ids[n].tolist() for n in range(len(ids))] == [
            reference_encode(text or "") for text in texts
        ]
        assert encoder.lengths(batch).tolist() == ids.lengths.tolist()

    assert_matches_reference()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_token_counts_match_reference_tokenizer(spark, name):
    rows = count_tokens(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
        vocabulary_path(name),
    ).collect()
    reference_encode = load_reference_encoder(name)
    assert [(row.doc_id, row.n_bytes, row.n_tokens) for row in rows] == [
        (doc_id, len((text or "").encode()), len(reference_encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]


def test_token_limit_is_inclusive(spark):
    rows = count_tokens(
        documents(spark, [(1, " a" * 1024), (2, " a" * 1025)])
    ).collect()
    assert [(row.n_tokens, row.over_limit) for row in rows] == [
        (1024, False),
        (1025, True),
    ]


def test_handles_invalid_utf8_and_empty_input(spark):
    # The 0xFF byte is injected deliberately to make the text invalid UTF-8.
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert count_tokens(invalid_df).select("n_tokens").first()[0] == len(
        load_reference_encoder(TOKENIZER_FILES[0])("a\ufffdb")
    )
    assert count_tokens(documents(spark, [])).collect() == []
