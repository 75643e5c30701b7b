"""Test the token ledger against a full recount, covering updates, batch replays and failed commits."""

import os
import random
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedhouse.llm import token_ledger
from feedhouse.llm.queries import standard_tokenizers
from feedhouse.llm.token_ledger import TokenLedger
from feedhouse.llm.tokens import count_words
from feedhouse.sources.commits import CommitLog
from tests.compare import assert_same_rows, rows, table
from tests.llm.corpus import (
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, tmp_path, {"words": count_words}, snapshot_every=2)


def ids(spark, *doc_ids):
    return table(spark, "doc_id bigint", zip(doc_ids))


def test_totals_match_full_recount_after_each_batch(spark, tmp_path):
    ledger = TokenLedger(
        spark,
        tmp_path,
        {"words": count_words, "characters": F.length},
        snapshot_every=2,
    )
    rng, current = random.Random(0), {}
    for batch_id in range(3):
        texts = [None, "", "a", generate_text(batch_id, 7), generate_text(batch_id, 30)]
        upserts = [
            (
                doc_id,
                rng.choice(texts),
                rng.choice(["en", None]),
                rng.choice(["web", "news", None]),
            )
            for doc_id in rng.sample(range(40), 25)
        ]
        deletes = rng.sample(range(45), 8)
        assert ledger.commit(
            batch_id,
            with_conflicting_columns(documents(spark, upserts), "n_tokens"),
            ids(spark, *deletes),
        )
        current = {
            key: row
            for key, row in (current | {row[0]: row for row in upserts}).items()
            if key not in deletes
        }
        doc_counts, token_counts = Counter(), Counter()
        for _, text, lang, source in current.values():
            for tokenizer, count in (
                ("words", len((text or "").split())),
                ("characters", len(text or "")),
            ):
                doc_counts[source, lang, tokenizer] += 1
                token_counts[source, lang, tokenizer] += count
        assert_same_rows(
            rows(ledger.totals()),
            [(*group, doc_counts[group], token_counts[group]) for group in doc_counts],
        )
    assert rows(ledger.counts().where("tokenizer = 'words'"), "doc_id") == sorted(
        zip(current)
    )


def test_replay_is_idempotent_and_conflicting_batch_id_is_rejected(spark, ledger):
    first_batch = documents(spark, [(1, "a b"), (2, "c")])
    assert ledger.commit("first", first_batch) and ledger.commit(
        "second", deletes=ids(spark, 1)
    )
    assert not ledger.commit("first", first_batch.repartition(5))
    with pytest.raises(ValueError, match="other content"):
        ledger.commit("first", documents(spark, [(1, "a b"), (2, "d")]))
    assert rows(ledger.totals()) == [("web", "en", "words", 1, 1)]


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(
    spark, ledger, monkeypatch
):
    def fail_commit(*args):
        raise OSError("lost the cluster")

    batch = documents(spark, [(1, "a b")])
    with monkeypatch.context() as patch:
        patch.setattr(CommitLog, "commit", fail_commit)
        with pytest.raises(OSError):
            ledger.commit(1, batch)
    assert rows(ledger.totals()) == []
    assert ledger.commit(1, batch)
    assert rows(ledger.totals()) == [("web", "en", "words", 1, 2)]


def inject_before_next_call(monkeypatch, target, method_name: str, callback) -> None:
    """Patch the method to run `callback` once, immediately before its next call."""

    def wrapper(*args):
        monkeypatch.undo()
        callback()
        return getattr(target, method_name)(*args)

    monkeypatch.setattr(target, method_name, wrapper)


def test_writer_retries_after_commit_conflict(spark, ledger, monkeypatch):
    concurrent_batch = documents(spark, [(1, "a"), (2, "b")])
    inject_before_next_call(
        monkeypatch,
        TokenLedger,
        "_write_tables",
        lambda: ledger.commit("quick", concurrent_batch),
    )
    assert ledger.commit("slow", documents(spark, [(1, "a b c")]))
    assert rows(ledger.totals()) == [("web", "en", "words", 2, 4)]


def test_concurrent_commits_apply_each_distinct_batch_exactly_once(
    spark, ledger, monkeypatch
):
    batch = documents(spark, [(1, "a b")])
    inject_before_next_call(
        monkeypatch, CommitLog, "commit", lambda: ledger.commit("twin", batch)
    )
    assert not ledger.commit("twin", batch)
    assert rows(ledger.counts(), "doc_id", "n_tokens") == [(1, 2)]

    inject_before_next_call(
        monkeypatch,
        CommitLog,
        "commit",
        lambda: ledger.commit("rival", documents(spark, [(2, "x"), (3, "y")])),
    )
    assert ledger.commit("next", documents(spark, [(2, "c d e")]), ids(spark, 1))
    assert rows(ledger.counts(), "doc_id", "n_tokens") == [(2, 3), (3, 1)]
    assert rows(ledger.totals()) == [("web", "en", "words", 2, 4)]
    assert len(ledger.root.glob("batch-*")) == 3


def test_small_batch_reads_one_bucket_and_skips_superseded_batches(
    spark, ledger, tmp_path_factory, monkeypatch
):
    rows_read = []

    def spy_lookup(history_df, *args, original_lookup=token_ledger.lookup):
        rows_read.append(history_df.count())
        return original_lookup(history_df, *args)

    monkeypatch.setattr(token_ledger, "lookup", spy_lookup)
    ledger.commit(
        "large", documents(spark, [(doc_id, "a b") for doc_id in range(3200)])
    )
    ledger.commit("small", documents(spark, [(7, "a")]))
    assert len(rows_read) == 1 and 50 < rows_read[0] < 150

    (superseded_dir,) = ledger.superseded_folders()
    ignore_superseded = shutil.ignore_patterns(Path(superseded_dir).name)
    pruned_dir = shutil.copytree(
        str(ledger.root),
        tmp_path_factory.mktemp("pruned") / "ledger",
        ignore=ignore_superseded,
    )
    reopened_ledger = TokenLedger(spark, pruned_dir, ledger.tokenizers, buckets=5)
    reopened_ledger.commit("last", deletes=ids(spark, 8))
    assert rows(reopened_ledger.totals(), "n_docs", "n_tokens") == [(3199, 6397)]


def test_duplicate_rows_null_ids_and_empty_batches(spark, ledger):
    ledger.commit(
        "odd",
        documents(spark, [(1, "a"), (1, "a"), (2, "a"), (2, "a b c"), (None, "a b")]),
    )
    ledger.commit("empty", documents(spark, []))
    assert rows(ledger.totals()) == [("web", "en", "words", 2, 4)]


def test_upsert_migrates_documents_to_new_tokenizer_version(spark, ledger):
    ledger.commit(1, documents(spark, [(1, "a b"), (2, "c d")]))
    TokenLedger(spark, ledger.root, {"characters": F.length}).commit(
        2, documents(spark, [(1, "a b")])
    )
    assert rows(ledger.totals(), "tokenizer", "n_docs", "n_tokens") == [
        ("characters", 1, 3),
        ("words", 1, 2),
    ]


def test_bpe_counts_match_huggingface_tokenizers(spark):
    texts = [
        "",
        "It's  a\n\n test 123 <|endoftext|> é😋 ",
        generate_text(0, 20_000).replace(". ", ". \n\n  "),
    ]
    fragments = [
        " ",
        "  ",
        "\n",
        "\u00a0",
        "\x1c",
        "'s",
        "'",
        "a",
        "7",
        ",",
        ".",
        "é",
        "字",
    ]
    texts += [
        ",".join(generate_words(0, 36_000)),
        "".join(generate_words(1, 42_000)),
        "漢字、かな。" * 10_000,
    ]
    texts += [
        "".join(random.Random(0).choices(fragments, k=400_000)),
        "a" + "\n" * 1_200_000 + "b",
    ]
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    reference_tokenizer.encode_special_tokens = True
    count_tokens = standard_tokenizers()["byte_bpe_50k"]
    actual = rows(
        documents(spark, enumerate([*texts, None, "\x00" * 100_000])).select(
            "doc_id", count_tokens(F.col("text"))
        )
    )
    expected = [
        len(reference_tokenizer.encode(text, add_special_tokens=False))
        for text in texts
    ]
    assert actual == list(enumerate([*expected, 0, 100_000]))
