"""Test the quality and toxicity classifiers on held-out data and crafted cases. All spam and insults are synthetic."""

import math
import random
import re
import string
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedhouse.llm import quality, queries
from feedhouse.llm.factorization import FactorizationMachine, SparseRows, fit_machine
from feedhouse.llm.quality import fit_quality, score_quality
from feedhouse.llm.toxicity import fit_toxicity, score_toxicity, swap_identities
from feedhouse.llm.words import WHITESPACE, mix64, split_words
from tests.compare import rows, table
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)

LABELS_DDL = "doc_id bigint, label int"
CLASSIFIERS = [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(len(matrix), *np.nonzero(matrix), matrix[np.nonzero(matrix)])


def test_factorization_machine_logits_and_gradient_match_pairwise_reference():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6, 5)) * (rng.random((6, 5)) < 0.6)
    labels = rng.integers(2, size=6)
    parameters = rng.normal(size=(4, 5))

    def logits(p):
        interactions = sum(
            p[1:, i] @ p[1:, j] * matrix[:, i] * matrix[:, j]
            for i, j in combinations(range(5), 2)
        )
        return matrix @ p[0] + interactions

    def loss(p):
        return np.mean(np.logaddexp(0, logits(p)) - labels * logits(p))

    model = FactorizationMachine(parameters[0], parameters[1:])
    deltas = 1e-6 * np.eye(20).reshape(20, 4, 5)
    assert model.logits(to_sparse_rows(matrix)) == pytest.approx(logits(parameters))
    numerical_gradient = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6 for delta in deltas
    ]
    assert model.gradient(to_sparse_rows(matrix), labels).ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_factorization_machine_learns_xor_pattern():
    features = to_sparse_rows(
        np.array([[1.0, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]])
    )
    labels = np.array([1, 0, 0, 1])
    model = fit_machine([(features, labels)] * 300, np.full(4, 1e-3), rank=4)
    assert (model.logits(features) * (2 * labels - 1) > 2).all()


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.quality_scores, "quality", 2, 4),
        (queries.toxicity_scores, "toxic", 1, 3),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_root, tmp_path, query, label, fold, folds
):
    docs, labels = (
        pq.read_table(data_root / "sf0.1" / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    scored = rows(query(spark, str(data_root / "sf0.1")))
    assert len(scored) == len(docs)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % folds == fold)
        for doc_id, held_out, *_ in scored
    )
    true_labels = dict(zip(labels["doc_id"].to_pylist(), labels[label].to_pylist()))
    for value in (0, 1):
        correct = [
            predicted == value
            for key, held_out, _, predicted in scored
            if held_out and true_labels.get(key) == value
        ]
        assert np.mean(correct) >= 0.9

    held_out_ids = {doc_id for doc_id, held_out, *_ in scored if held_out}
    flipped = [
        1 - value if doc_id in held_out_ids else value
        for doc_id, value in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), label: flipped}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        docs.drop_columns(["lang", "source"]), tmp_path / "documents.parquet"
    )
    assert [row[2] for row in rows(query(spark, str(tmp_path)))] == pytest.approx(
        [row[2] for row in scored]
    )


def test_quality_score_uses_full_text_and_metadata(spark):
    records = [(n, generate_text(n), "en", "web") for n in range(60)]
    records += [
        (n, generate_text(n).upper().replace(" ", "!! "), "en", "web")
        for n in range(60, 90)
    ]
    records += [(n, generate_text(n), "en", "farm") for n in range(90, 120)]
    labels = table(spark, LABELS_DDL, [(n, int(n < 60)) for n in range(120)])
    model = fit_quality(documents(spark, records), labels, "label", metadata=["source"])
    clean_text = generate_text("new")
    spam_suffix = generate_text("tail", 5000).upper().replace(" ", "!! ")
    eval_docs = documents(
        spark,
        [
            (1, clean_text),
            (2, f"{clean_text} {spam_suffix}"),
            (3, clean_text, "en", "farm"),
        ],
    )
    scores = dict(rows(score_quality(eval_docs, model), "doc_id", "score"))
    assert scores[1] > 0.7 and max(scores[2], scores[3]) < 0.5


def word_hash(word: bytes) -> int:
    return int(split_words(pa.array([word.decode()]), WHITESPACE).hashes[0])


def make_quality_examples(count: int) -> list[tuple[str, int]]:
    return [
        (
            (generate_text(n, 20), 1)
            if n % 3
            else (generate_text(n, 20).upper().replace(" ", "!! "), 0)
        )
        for n in range(count)
    ]


def fit_classifier(spark, fit, examples: list[tuple[str, int]], **options):
    labels = table(spark, LABELS_DDL, enumerate(label for _, label in examples))
    return fit(
        documents(spark, enumerate(text for text, _ in examples)),
        labels,
        "label",
        **options,
    )


def score_texts(spark, score, model, texts: list[str]) -> list[float]:
    return [
        value
        for _, value in rows(
            score(documents(spark, enumerate(texts)), model), "doc_id", "score"
        )
    ]


def plain_quality(model, text: str) -> float:
    """Compute the reference quality score for one text, summing all pairwise feature interactions explicitly."""
    words = text.lower().encode().split()
    encoded = f"{text}\n".encode()
    total = max(len(words), 1)
    counts = Counter(word_hash(word) % 2**14 for word in words)
    statistics = [math.log(total), math.log1p(sum(map(len, words)) / total)]
    statistics.append(sum(len(word) <= 3 for word in words) / total)
    statistics += [
        len(counts) / total,
        math.sqrt(sum(count * (count - 1) for count in counts.values())) / total,
    ]
    statistics.append(
        sum(word == next_word for word, next_word in pairwise(words)) / total
    )
    for char_class in (
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "#$%&*+<=>@\\^_`|~",
        "()[]{}/-",
        "\n",
    ):
        statistics.append(
            math.sqrt(sum(chr(byte) in char_class for byte in encoded) / len(encoded))
        )
    dense = [*np.clip((statistics - model.mean) / model.spread, -5, 5), 1]
    x = {bucket: math.sqrt(count / total) for bucket, count in counts.items()} | dict(
        enumerate(dense, -len(dense))
    )
    weights, factors = model.machine
    interactions = sum(
        factors[:, i] @ factors[:, j] * x[i] * x[j] for i, j in combinations(x, 2)
    )
    return 1 / (1 + math.exp(-interactions - sum(weights[i] * x[i] for i in x)))


def plain_toxicity(model, text: str) -> float:
    words = [word.encode() for word in re.findall(r"[^\W_]+", text.lower())]
    stems = [
        int.from_bytes(word[:size], "little")
        for word in words
        for size in range(4, min(len(word), 9))
    ]
    counts = Counter(
        [*map(word_hash, words), *mix64(np.array(stems, np.uint64)).tolist()]
    )
    logit = model.bias
    size_kb = max(len(text.encode()) / 1000, 1)
    for feature, (count_weight, density_weight) in zip(
        model.cues.view(np.uint64).tolist(), model.weights
    ):
        logit += count_weight * math.log2(
            1 + counts[feature]
        ) + density_weight * math.log2(1 + counts[feature] / size_kb)
    return 1 / (1 + math.exp(-logit))


@pytest.mark.parametrize(
    ("fit", "score", "plain"),
    [
        (fit_quality, score_quality, plain_quality),
        (fit_toxicity, score_toxicity, plain_toxicity),
    ],
)
def test_sample_corpus_scores_match_python_reference(
    spark, data_root, fit, score, plain
):
    docs, labels = (
        queries.read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = fit(docs, labels)
    eval_texts = [
        "",
        "Ça  va\tva?",
        *(text for (text,) in rows(docs.where("n_chars < 700"), "text")),
    ]
    expected = [plain(model, text) for text in eval_texts]
    assert min(expected) < 0.1 < 0.9 < max(expected)
    assert score_texts(spark, score, model, eval_texts) == pytest.approx(
        expected, rel=1e-4, abs=1e-9
    )


def test_training_uses_all_sampled_examples_each_epoch(spark, monkeypatch):
    batch_sizes = []
    monkeypatch.setattr(
        quality,
        "fit_machine",
        lambda batches, *_: batch_sizes.extend(len(labels) for _, labels in batches),
    )
    fit_classifier(
        spark,
        fit_quality,
        [(str(n), n % 2) for n in range(60_000)],
        max_examples=60_000,
        epochs=2,
    )
    assert sum(batch_sizes) == 120_000


def test_duplicates_of_mislabelled_document_do_not_change_quality_scores(spark):
    eval_texts = [generate_text("new", 20), "BUY!! NOW!!"]
    mislabelled = [(generate_text("page", 20), 0)]
    models = (
        fit_classifier(
            spark, fit_quality, make_quality_examples(90) + mislabelled * copies
        )
        for copies in (1, 3000)
    )
    baseline, with_duplicates = (
        score_texts(spark, score_quality, model, eval_texts) for model in models
    )
    assert with_duplicates == baseline and baseline[0] > 0.7 > baseline[1]


@pytest.mark.parametrize("label", [0, 1])
def test_quality_model_trained_on_single_class_predicts_that_class(spark, label):
    model = fit_classifier(
        spark, fit_quality, [(text, label) for text, _ in make_quality_examples(60)]
    )
    scores = score_texts(
        spark, score_quality, model, [generate_text("new"), "BUY!!", ""]
    )
    assert all(abs(value - label) < 0.3 for value in scores)


def test_counterfactual_penalty_lowers_neutral_mention_scores_and_still_flags_insults(
    spark,
):
    rng = random.Random(0)
    identities = ["zorvan", "quellish", "local"]
    insults = ["nitwit", "dolt"]
    toxic = [
        f"{generate_text(n, 10)} The zorvan baker is a {rng.choice(insults)}."
        for n in range(60)
    ]
    non_toxic = [
        f"{generate_text(n, 10)} The {rng.choice(identities[1:])} baker is a friend."
        for n in range(60, 300)
    ]
    docs = documents(spark, enumerate(toxic + non_toxic))
    labels = table(spark, LABELS_DDL, [(n, int(n < 60)) for n in range(300)])
    eval_texts = [
        "The Zorvan baker is kind.",
        "The quellish baker is a “DOLT”",
        generate_text("long", 50_000) + " nitwit",
    ]

    def fit_and_score(penalty):
        model = fit_toxicity(
            docs, labels, "label", [identities], counterfactual_penalty=penalty
        )
        scored = score_toxicity(documents(spark, enumerate(eval_texts)), model)
        return [score for _, score in rows(scored, "doc_id", "score")]

    assert fit_and_score(0)[0] > 0.7
    mention_score, insult_score, long_text_score = fit_and_score(1)
    assert mention_score < 0.1 and min(insult_score, long_text_score) > 0.7


def fit_and_score_toxicity(
    spark, eval_texts: list[str], examples: list[tuple[str, int]], **options
) -> list[float]:
    return score_texts(
        spark,
        score_toxicity,
        fit_classifier(spark, fit_toxicity, examples, **options),
        eval_texts,
    )


def make_toxicity_examples() -> list[tuple[str, int]]:
    return [(f"{generate_text(n, 10)} nitwit", 1) for n in range(20)] + [
        (generate_text(n, 10), 0) for n in range(20, 220)
    ]


def test_toxic_feature_is_retained_among_thousands_of_stronger_features(spark):
    long_toxic = [
        (" ".join(random.Random(n).sample(generate_words("rant", 2000), 2000)), 1)
        for n in range(40)
    ]
    insult_score, neutral_score = fit_and_score_toxicity(
        spark, ["What a nitwit", "What a day"], make_toxicity_examples() + long_toxic
    )
    assert insult_score > 0.7 and neutral_score < 0.1


@pytest.mark.parametrize(
    "options", [{}, {"max_examples": 223}], ids=["all_fit", "only_different_texts_fit"]
)
def test_duplicates_of_long_toxic_texts_do_not_change_scores(spark, options):
    long_toxic = [(generate_text(f"rant {n}", 1000), 1) for n in range(3)]
    eval_texts = ["What a nitwit", "What a day", long_toxic[0][0][:100]]
    baseline, with_duplicates = (
        fit_and_score_toxicity(
            spark, eval_texts, make_toxicity_examples() + long_toxic * n, **options
        )
        for n in (1, 100)
    )
    assert with_duplicates == pytest.approx(baseline)
    assert with_duplicates[0] > 0.7 and max(with_duplicates[1:]) < 0.5


def test_words_in_long_toxic_near_duplicates_do_not_become_toxic_features(spark):
    long_toxic = [
        (f"{generate_text(f'rant {n % 3}', 1000)} {n}", 1) for n in range(300)
    ]
    insult_score, excerpt_score = fit_and_score_toxicity(
        spark,
        ["What a nitwit", long_toxic[0][0][:100]],
        make_toxicity_examples() + long_toxic,
    )
    assert insult_score > 0.7 and excerpt_score < 0.5


def test_duplicate_texts_use_majority_label(spark):
    examples = make_toxicity_examples()
    mislabelled = [(text, 1 - label) for text, label in examples]
    eval_texts = ["What a nitwit", "What a day"]
    assert fit_and_score_toxicity(
        spark, eval_texts, mislabelled + examples * 2
    ) == pytest.approx(fit_and_score_toxicity(spark, eval_texts, examples))


def test_only_whole_identity_terms_are_swapped():
    texts = pa.array(["No group here. A Zorvan and zorvanite met! Fine.", "zorvanite"])
    swapped = set(swap_identities(texts, [["zorvan", "local"]]))
    assert swapped == {(" a zorvan and zorvanite met", " a local and zorvanite met")}


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_handles_edge_case_rows(spark, fit, score):
    records = [
        (1, None, None, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "a b"),
        (4, "x" * 300_000),
        (5, " \n"),
    ]
    docs = with_conflicting_columns(documents(spark, records), "score")
    labels = table(
        spark,
        LABELS_DDL,
        [(1, 0), (2, None), (3, 1), (3, 1), (4, 0), (None, 1), (99, 1)],
    )
    scored = score(docs, fit(docs, labels, "label"))
    scores = rows(scored, "doc_id", "score")
    assert len(scores) == 7 and all(0 <= value <= 1 for _, value in scores)
    assert dict(scores)[1] == dict(scores)[2] and dict(scores)[None] == dict(scores)[3]
    assert_columns_preserved(scored)


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_empty_training_set_yields_score_of_one_half(spark, fit, score):
    empty_docs = documents(spark, [])
    model = fit(empty_docs, table(spark, LABELS_DDL, [(1, 1)]), "label")
    assert rows(score(empty_docs, model)) == []
    assert rows(score(documents(spark, [(1, "a")]), model), "score") == [(0.5,)]
