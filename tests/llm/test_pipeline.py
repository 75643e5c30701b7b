"""Test the pipeline on a corpus with one test case per stage. Low-quality texts are synthetic."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from feedhouse.sources.scratch import materialize
from tests.compare import rows, table
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = [(n, int(n < 100)) for n in range(0, 130, 2)]
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(
        spark, "item_id bigint, text string", [(1, generate_text("item", 10))]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    clean = [
        (n, generate_text(n), "en", "web" if n < 90 else "books") for n in range(100)
    ]
    low_quality = [(n, "BUY!! " * 60) for n in range(100, 128)] + [
        (128, None, None, None),
        (129, ""),
    ]
    duplicates = [
        (200, generate_text(1)),
        (201, f"{generate_text(2)} Extra."),
        clean[3],
    ]
    contaminated = (300, f"{generate_text('leak', 50)} {generate_text('item', 10)}")
    output_cols = ("score", "kept", "n_hit", "rate", "copies", "posterior")
    docs = input_df = with_conflicting_columns(
        documents(spark, [*clean, *low_quality, *duplicates, contaminated]),
        *output_cols,
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes and set(rows(docs)) <= set(rows(input_df))
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage[name] = [doc_id for (doc_id,) in rows(docs, "doc_id")]
    assert ids_by_stage["quality"] == sorted([*range(100), 3, 200, 201, 300])
    assert ids_by_stage["near_duplicates"] == [*range(100), 300]
    assert ids_by_stage["decontamination"] == list(range(100))
    assert Counter(doc_id >= 90 for doc_id in ids_by_stage["mixing"]) == pytest.approx(
        {False: 75, True: 25}, abs=8
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert (
        len(set(rows(docs, "shard", "slot"))) == len(ids_by_stage["mixing"])
        and len(set(rows(docs, "shard"))) == 8
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", [None, 900, 901, 902, 902, 903, 904]),
        ("near_duplicates", [None, 900, 901, 902, 903]),
        ("decontamination", [None, 900, 901, 902, 902, 903]),
        ("mixing", [None, 902, 902, 903, 904]),
        ("sharding", [None, 900, 901, 902, 902, 903, 904]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, data_dir, name, kept):
    """These documents are unlabelled, so the quality stage should not reject any of them."""
    long_text = generate_text(0, 50_000)
    records = [
        (900, None, None, None),
        (901, ""),
        (902, "a b"),
        (902, "a b"),
        (None, "a b"),
        (903, long_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*records, (904, f"{long_text} {generate_text('item', 10)}")]),
        "copies",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert [doc_id for (doc_id,) in rows(result_df, "doc_id")] == kept
    assert set(rows(result_df.drop("size", "shard", "slot"))) <= set(rows(docs))


def test_repeated_documents_are_spaced_apart_within_shard(spark, data_dir):
    docs = documents(
        spark,
        [(n, generate_text(n, 10)) for n in range(2000) for _ in range(1 + n % 4)],
    )
    assignments = rows(
        corpus_pipeline.shard(spark, docs, data_dir), "shard", "slot", "doc_id"
    )
    last_slot = {}
    shard_sizes = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]
    for shard, slot, doc_id in assignments:
        assert slot - last_slot.get((shard, doc_id), -1000) > shard_sizes[shard] / 10
        last_slot[shard, doc_id] = slot


def test_run_deletes_intermediate_results(spark, data_dir, monkeypatch):
    input_files = []

    def record_input_file(spark, docs, data_dir):
        input_files.append(Path(urlparse(docs.inputFiles()[0]).path))
        return docs

    documents(spark, [(1, generate_text(1))]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("unchanged", record_input_file)] * 3
    )
    assert rows(corpus_pipeline.run(spark, data_dir), "doc_id") == [(1,)]
    assert [file.exists() for file in input_files] == [True, False, False]


def test_empty_corpus_returns_no_rows(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, data_dir)) == []
