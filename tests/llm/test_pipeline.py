"""Tests for the corpus pipeline stages. The inline texts and email address are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES
from filmlake.cli import build_parser
from filmlake.llm import bloom, selection
from filmlake.llm.__main__ import JOBS
from filmlake.llm.corpus import ensure_unique_ids
from filmlake.llm.jobs import read_table
from filmlake.llm.language import train_language_model
from filmlake.session import settings
from tests.llm.support import (
    as_bytes,
    create_df,
    random_text,
    encode_text,
    add_dirty_data,
)
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the cat and the dog share the house "
GERMAN = "der hund und die katze über der straße "
ROWS = [
    (0, ENGLISH + random_text(1, 200), "en", "src0", None),
    (1, ENGLISH + random_text(1, 198), "en", "src0", 5),
    (2, GERMAN * 3, "de", None, 5),
    (3, GERMAN + "an a@b.example", None, "src1", 5),
    (4, None, "en", "src1", None),
    (5, "", "en", "src1", 0),
    (6, "12 345", None, None, 6),
    (7, random_text(2, 30_000), "en", "src13", 5),
]


def run_stage(spark, stage, rows=ROWS):
    conflicting_columns = (
        "score",
        "lang_pred",
        "kept",
        "_edit",
        "n_tokens",
        "epoch",
        "offset",
    )
    return stage(
        spark,
        add_dirty_data(create_df(spark, rows, SCHEMA), *conflicting_columns),
        "not read",
    )


def test_language_filter_drops_undetermined_texts_and_fills_missing_labels(spark):
    filled_row = (3, ROWS[3][1], "de", "src1", 5)
    filtered_df = run_stage(spark, corpus_pipeline.keep_known_languages)
    assert collect_sorted_rows(filtered_df) == [*ROWS[:3], filled_row, ROWS[7]]


def test_language_filter_keeps_label_variants_and_drops_mixed_language_texts(
    spark, sample
):
    is_british = (F.col("lang") == "en") & (F.col("doc_id") % 2 == 0)
    docs = read_table(spark, sample)
    docs = docs.withColumn("lang", F.when(is_british, "en-GB").otherwise(F.col("lang")))
    english, german = (
        [row.text for row in docs.filter(f"lang = '{lang}' AND n_chars > 2000").take(5)]
        for lang in ("en", "de")
    )
    texts = [f"{a[:2000]} {b[:2000]}" for a, b in zip(english, german)]
    mixed_df = create_df(
        spark, [(-n, text, None, None, 0) for n, text in enumerate(texts, 1)], SCHEMA
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs.union(mixed_df), "not read"
    )
    counts = [
        F.count_if(F.col("lang").startswith("en")),
        F.count_if(F.col("doc_id") < 0),
    ]
    english_count, mixed_count = filtered_df.agg(*counts).first()
    assert english_count >= 0.99 * docs.agg(*counts).first()[0] and (
        len(texts),
        mixed_count,
    ) == (5, 0)


def test_language_check_is_skipped_without_labels_unless_model_is_given(spark, caplog):
    labelled_df = create_df(spark, ROWS[:7], SCHEMA)
    docs = labelled_df.withColumn("lang", F.lit(None).cast("string"))
    unchecked_df = corpus_pipeline.keep_known_languages(spark, docs, "not read")
    assert collect_sorted_rows(unchecked_df.select("doc_id", "lang")) == [
        (n, None) for n in range(4)
    ]
    assert "languages are not checked" in caplog.text
    checked_df = corpus_pipeline.keep_known_languages(
        spark, docs, "", train_language_model(labelled_df)
    )
    assert [row[2] for row in collect_sorted_rows(checked_df)] == [
        "en",
        "en",
        "de",
        "de",
    ]


def test_id_uniqueness_is_rechecked_only_for_derived_dataframes(spark):
    docs = ensure_unique_ids(create_df(spark, ROWS, SCHEMA), *COLUMNS)
    sc = spark.sparkContext
    job_ids_before = sc.statusTracker().getJobIdsForGroup()
    ensure_unique_ids(docs, "doc_id", "text")
    assert max(sc.statusTracker().getJobIdsForGroup()) == max(job_ids_before)
    assert ensure_unique_ids(docs.union(docs), "doc_id", "text").count() == len(ROWS)


@pytest.mark.parametrize(("name", "stage"), STAGES[1:])
def test_stage_output_is_unchanged_when_size_limits_are_exceeded(
    spark, tiny, monkeypatch, name, stage
):
    expected = collect_sorted_rows(stage(spark, read_table(spark, tiny), tiny))
    monkeypatch.setattr(selection, "BROADCAST_NUMBERS", -1)
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_sorted_rows(stage(spark, read_table(spark, tiny), tiny)) == expected
        )


def test_keeps_one_document_per_near_duplicate_group(spark):
    assert collect_sorted_rows(
        run_stage(spark, corpus_pipeline.drop_near_duplicates)
    ) == [ROWS[0], *ROWS[2:]]


def test_redacts_only_personal_data(spark):
    texts = [text and text.replace("a@b.example", "<EMAIL>") for _, text, *_ in ROWS]
    expected = [
        (row[0], text, *row[2:4], None if text is None else len(text))
        for row, text in zip(ROWS, texts)
    ]
    assert (
        collect_sorted_rows(run_stage(spark, corpus_pipeline.redact_personal_data))
        == expected
    )


def test_mixing_downsamples_overrepresented_source(spark):
    bulk_rows = [(n, random_text(n, 100), "en", "src0", 5) for n in range(10, 110)]
    sampled_rows = collect_sorted_rows(
        run_stage(spark, corpus_pipeline.mix_to_target_weights, ROWS[2:7] + bulk_rows)
    )
    assert sampled_rows[:5] == ROWS[2:7]
    assert set(sampled_rows[5:]) < set(bulk_rows) and len(set(sampled_rows[5:])) == len(
        sampled_rows[5:]
    ) in range(73, 78)


def test_packing_preserves_all_tokens(spark):
    tokens_by_doc = dict.fromkeys(range(len(ROWS)), b"")
    chunks = run_stage(spark, corpus_pipeline.pack_sequences).select(
        "doc_id", "piece", "ids"
    )
    for doc_id, _, ids in collect_sorted_rows(chunks):
        tokens_by_doc[doc_id] += ids
    assert tokens_by_doc == {
        doc_id: as_bytes(encode_text(text)) for doc_id, text, *_ in ROWS
    }


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_empty_input_returns_no_rows(spark, name, stage):
    result = run_stage(spark, stage, [])
    assert result.isEmpty() and (result.columns == COLUMNS) == (name != "packing")


def test_full_pipeline_packs_distinct_documents(spark, tiny):
    packed_ids = corpus_pipeline.run(spark, tiny).select("doc_id").distinct()
    texts = read_table(spark, tiny).join(packed_ids, "doc_id")
    count, distinct_count = texts.agg(F.count("*"), F.count_distinct("text")).first()
    assert 100 < count == distinct_count < 189


def test_cli_parses_job_and_options():
    options = build_parser(JOBS).parse_args(["mix_sources", "data", "--share", "0.5"])
    assert (options.job, options.share, options.seed) == ("mix_sources", 0.5, 0)
