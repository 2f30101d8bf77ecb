"""End-to-end tests of the queries and the pipeline on the sample dataset and edge-case rows."""

import hashlib
import math
from collections import Counter, defaultdict
from statistics import mean

import pytest

import corpus_pipeline
from harborspark.llm import queries
from harborspark.llm.steps import keep
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_duckdb


def collect_held_out_rows(spark, data_dir, result_df):
    labels_df = queries.read_table(spark, data_dir, "labels")
    return result_df.where(queries.is_held_out()).join(labels_df, "doc_id").collect()


def test_toxicity_model_generalizes_from_a_few_hundred_labels(spark, sample_data):
    rows = collect_held_out_rows(
        spark, sample_data, queries.toxicity_scores(spark, sample_data)
    )
    assert mean(row.predicted for row in rows if row.toxic) > 0.6
    assert mean(row.predicted for row in rows if not row.toxic) < 0.02


def test_quality_filter_keeps_high_quality_and_drops_low_quality_documents(
    spark, sample_data
):
    rows = collect_held_out_rows(
        spark, sample_data, queries.quality_verdicts(spark, sample_data)
    )
    assert mean(row.kept for row in rows if row.quality) > 0.95
    assert mean(row.kept for row in rows if not row.quality) < 0.5


def test_near_duplicates_match_reference_sql(spark, sample_data):
    expected = run_duckdb(sample_data, queries.cross_check_sql("near_duplicates"))
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.near_duplicates(spark, sample_data), expected)


def test_source_mix_preserves_corpus_size_and_meets_targets(spark, sample_data):
    rows = queries.source_mix(spark, sample_data).collect()
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source_size, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert all(
        words == pytest.approx(target, rel=1e-3)
        for (_, target), words in sampled_words.items()
    )


def test_packing_preserves_all_tokens_with_little_padding(spark, sample_data):
    chunks = queries.packed_sequences(spark, sample_data).collect()
    tokens_per_doc = defaultdict(int)
    for chunk in chunks:
        tokens_per_doc[chunk.doc_id] += chunk.length
    counts = queries.token_counts(spark, sample_data).collect()
    assert tokens_per_doc == {row.doc_id: row.n_tokens + 1 for row in counts}
    assert len({chunk.sequence_id for chunk in chunks}) <= 1.01 * math.ceil(
        sum(tokens_per_doc.values()) / 2048
    )


def test_adding_a_shard_moves_rows_only_to_the_new_shard(spark, sample_data):
    rows = queries.shard_placement(spark, sample_data).collect()
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}


def test_findings_are_sorted_by_start_and_digest_excludes_entropy_findings(
    spark, tmp_path
):
    # The credential is a fake test value.
    docs = documents(spark, [(1, "my token=0f1e2d3c4b5a69788796a5b4"), (2, None)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pattern_findings = "assign:3:33,hex:9:33"
    all_findings = f"{pattern_findings},entropy_hex:9:33,entropy_mixed:9:30"
    assert sorted(
        map(tuple, queries.secret_findings(spark, str(tmp_path)).collect())
    ) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_findings.encode()).hexdigest(),
            all_findings,
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Write a dataset of clean documents plus synthetic insults, duplicates and a fake credential."""
    data_dir = tmp_path_factory.mktemp("planted")
    rows = [
        (n, generate_text(90, n) + " grobnak" * (n % 5 == 0), "en", "abc"[n % 3])
        for n in range(100, 400)
    ]
    rows += [
        (400, rows[1][1]),
        (401, replace_random_words(rows[2][1], 1, 0)),
        (402, "log in with password: hunter22 now"),
    ]
    with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, *rows])).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(100, 300)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, planted):
    results = [queries.read_table(spark, planted, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(keep(stage(spark, results[-1], planted)))
    assert all(df.schema == results[0].schema for df in results[:-1])

    raw, non_toxic, deduplicated, redacted, mixed, packed = (
        Counter(df.collect()) for df in results
    )
    assert {row.doc_id for row in raw - non_toxic} == set(range(100, 400, 5))
    assert sorted(row.doc_id for row in (non_toxic - deduplicated).elements()) == [
        3,
        400,
        401,
    ]
    assert [(row.text, row.n_chars) for row in redacted - deduplicated] == [
        ("log in with [REDACTED] now", 26)
    ]
    assert redacted.total() == deduplicated.total()
    assert mixed.keys() <= redacted.keys() and max(mixed.values()) == 3
    first_chunk_counts = Counter(
        chunk.doc_id for chunk in packed.elements() if chunk.piece == 0
    )
    assert first_chunk_counts == Counter(row.doc_id for row in mixed.elements())
    assert Counter(corpus_pipeline.run(spark, planted).collect()) == packed


def test_each_stage_handles_empty_input(spark, planted):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), planted).collect() == []
