import zlib

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import language, queries
from holdfast.llm.ftrl import Example, FtrlOptimizer, fit_temperature, softmax
from holdfast.llm.language import fit_language_model
from tests.llm.texts import collect_by_doc_id, documents, generate_text, table
from tests.support import read_stored_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "ka ström zü ne ach", "cc": "да нет ко ми"}


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 400, "bb": 30, "cc": 30}
    rows = [
        (n, generate_text(n, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(doc_counts[lang])
    ]
    rows += [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
        *rows[:1] * 300,
    ]
    return fit_language_model(table(spark, rows, LABELLED_SCHEMA), max_fit_rows=150)


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    examples = [
        Example(np.array([n % 3, 3 + rng.integers(500)]), np.array([1.0, 0.1]), n % 3)
        for n in range(600)
    ]
    weights = FtrlOptimizer(l1=0.2).fit(examples, 503, 3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, (4000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_slicing_long_texts_preserves_ngram_counts(monkeypatch):
    texts = pa.array([generate_text(0, 400), None, "Ab, AB", generate_text(1, 90)])
    counts = language._count_ngrams(texts)
    monkeypatch.setattr(language, "SLICE_CHARACTERS", 97)
    assert all(
        np.array_equal(sliced, unsliced)
        for sliced, unsliced in zip(language._count_ngrams(texts), counts)
    )
    assert sorted(counts.values[counts.offsets[2] : counts.offsets[3]]) == [
        1,
        2,
        2,
        2,
        2,
        2,
        2,
        2,
    ]


def test_classifies_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    mixed_language_text = f"{generate_text(1, 3000, SYLLABLES['aa'])} {generate_text(2, 300_000, SYLLABLES['bb'])}"
    texts = [
        None,
        "",
        " \n",
        "12 + 3 😀",
        generate_text(900, 8, SYLLABLES["aa"]),
        generate_text(901, 5, SYLLABLES["cc"]).upper(),
    ]
    docs = documents(spark, [*texts, mixed_language_text])
    predictions = collect_by_doc_id(model.identify(docs), "lang_pred", "score")
    assert model.languages == tuple(SYLLABLES)
    assert predictions[:4] == [("und", 0.0)] * 4 and [
        lang for lang, _ in predictions[4:]
    ] == ["aa", "cc", "bb"]
    identified_docs = model.keep_identified(docs)
    assert identified_docs.columns == docs.columns and sorted(
        row.doc_id for row in identified_docs.select("doc_id").collect()
    ) == [4, 5, 6]


def test_learns_language_from_single_duplicated_text(spark):
    rows = [
        (n, generate_text(0, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(500)
    ]
    docs = table(spark, rows, LABELLED_SCHEMA)
    assert fit_language_model(docs, max_fit_rows=9).keep_identified(
        docs
    ).count() == len(rows)


def test_handles_empty_tables_and_null_or_duplicate_ids(spark, model):
    assert model.identify(documents(spark, [])).count() == 0
    docs = table(
        spark,
        [(None, "kalo", None), (1, "kalo", None), (1, "kalo", None)],
        LABELLED_SCHEMA,
    )
    assert [row.lang_pred for row in model.identify(docs).collect()] == ["aa"] * 3
    assert {
        row.lang_pred
        for row in fit_language_model(table(spark, [], LABELLED_SCHEMA))
        .identify(docs)
        .collect()
    } == {"und"}


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, medium_dir):
    rows = read_stored_rows(medium_dir, "documents")
    predictions = collect_by_doc_id(
        queries.language_id(spark, medium_dir), "held_out", "lang_pred", "score"
    )
    assert [pred[0] for pred in predictions] == [
        zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2 for row in rows
    ]
    accuracy, confidence = np.mean(
        [
            (pred[1] == row["lang"], pred[2])
            for row, pred in zip(rows, predictions)
            if pred[0]
        ],
        axis=0,
    )
    assert accuracy >= 0.97 and abs(accuracy - confidence) < 0.03
