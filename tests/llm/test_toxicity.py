"""The abusive sentences in this module are synthetic test data."""

import zlib

import numpy as np
import pytest

from holdfast.llm import key_filter, queries, toxicity
from holdfast.llm.scratch import ScratchDirectory
from holdfast.llm.toxicity import ToxicityModel, fit_toxicity_model
from holdfast.llm.toxicity_grammar import AIMED, NEGATED, REPORTED, ToxicityGrammar
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
)
from tests.support import (
    assert_results_equal,
    auc,
    collect_sorted_rows,
    read_stored_rows,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
GRAMMAR = ToxicityGrammar.with_insults()


def fit_model(
    spark, toxic_texts: list[str], clean_texts: list[str], **kwargs
) -> ToxicityModel:
    labels_df = table(
        spark, enumerate([1] * len(toxic_texts) + [0] * len(clean_texts)), LABELS_SCHEMA
    )
    return fit_toxicity_model(
        documents(spark, toxic_texts + clean_texts), labels_df, **kwargs
    )


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What an IDIOT", {"idiot": 1}),
        ("You are an idiot", {"idiot": AIMED}),
        ("idiot, you", {"idiot": AIMED}),
        ("You went home. An idiot stayed", {"idiot": 1}),
        ("You aren’t an idiot", {"idiot": AIMED * NEGATED}),
        ("Not clever but a moron", {"moron": 1}),
        ("Someone said that you are a loser", {"loser": AIMED * REPORTED}),
        ('The word "moron" suits a jerk', {"moron": REPORTED, "jerk": 1}),
        ("idiot and idiot. Moron!", {"idiot": 2, "moron": 1}),
        ("I will kill you", {"kill": AIMED}),
        ("Ich werde dich töten", {"töten": AIMED}),
        ("I would never hurt you", {"hurt": AIMED * NEGATED}),
        ("We will kill the process", {}),
        ("You can beat the eggs", {}),
        ("idiotic", {}),
    ],
)
def test_matches_are_weighted_by_clause_context(text, weights):
    assert dict(GRAMMAR.matches(text)) == pytest.approx(weights)


def test_falls_back_to_builtin_grammar_without_labels(spark):
    toxic_texts = [
        "You idiot!",
        "I am going to hurt you",
        f"{generate_text(0, 100_000)} you moron",
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "You are not an idiot",
        "The article said he was called a moron",
    ]
    docs_df = documents(spark, [*toxic_texts, *clean_texts])
    model = fit_toxicity_model(docs_df, table(spark, [], LABELS_SCHEMA))
    assert [
        score >= 0.5 for score in collect_by_doc_id(model.score(docs_df), "score")
    ] == [True] * 3 + [False] * len(clean_texts)
    assert (
        model.score(
            table(
                spark, [(None, "a"), (1, "a"), (1, "a")], "doc_id bigint, text string"
            )
        ).count()
        == 3
    )
    empty_df = documents(spark, [])
    assert (
        fit_toxicity_model(empty_df, table(spark, [(1, 1)], LABELS_SCHEMA))
        .score(empty_df)
        .count()
        == 0
    )


def test_grammar_rules_apply_to_learned_insults(spark):
    insults = ["gronk", "zorble", "fnarg"]
    texts = [
        f"{generate_text(n, 40)} {insults[n % 3] if n % 5 == 0 else ''} {generate_text(n + 1000, 9)}"
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (5, 1),
    ]
    model = fit_toxicity_model(
        documents(spark, texts), table(spark, labels, LABELS_SCHEMA), max_fit_rows=300
    )
    assert set(model.strengths) - GRAMMAR.triggers == set(insults)
    results = collect_by_doc_id(
        model.score(
            documents(spark, ["Such a Gronk", "not a gronk", generate_text(9999, 200)])
        ),
        "score",
        "hits",
    )
    assert [(score >= 0.5, hits) for score, hits in results] == [
        (True, ["gronk"]),
        (False, ["gronk"]),
        (False, []),
    ]


def test_matches_exact_word_then_falls_back_to_longest_stem():
    grammar = ToxicityGrammar.with_insults(["gronk*", "gronkel*", "gronkish", "your*"])
    matches = grammar.matches(
        "Gronk. Gronks. Gronkels. Gronkish. Ungronk. Gron. Yourself"
    )
    assert dict(matches) == {"gronk*": 2, "gronkel*": 1, "gronkish": 1}
    assert dict(grammar.matches("You are no gronker")) == pytest.approx(
        {"gronk*": AIMED * NEGATED}
    )


def test_learns_stem_from_rare_variants_but_not_from_single_word(spark):
    variants = [
        f"gronk{vowel}{consonant}" for vowel in "aeiou" for consonant in "lmnrstvz"
    ]
    insults = {5 * n: insult for n, insult in enumerate([*variants, *["zorble"] * 40])}
    texts = [f"{generate_text(n, 40)} {insults.get(n, '')}" for n in range(400)]
    labels_df = table(
        spark, [(n, int(n in insults)) for n in range(400)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    assert set(model.strengths) - GRAMMAR.triggers == {"gronk*", "zorble"}
    scores = collect_by_doc_id(
        model.score(documents(spark, ["Such gronkery", "no gronkery", "Such zorbing"])),
        "score",
    )
    assert [score >= 0.5 for score in scores] == [True, False, False]


def test_exceeding_max_learned_words_raises_instead_of_truncating(spark):
    insults = ["gronk", "zorble", "fnarg"]
    toxic_texts = [f"{generate_text(n, 40)} {insults[n % 3]}" for n in range(60)]
    clean_texts = [generate_text(n, 40) for n in range(60, 400)]
    assert set(
        fit_model(spark, toxic_texts, clean_texts, max_learned_words=3).strengths
    ) - GRAMMAR.triggers == set(insults)
    with pytest.raises(ValueError, match="at most 2 .* max_learned_words"):
        fit_model(spark, toxic_texts, clean_texts, max_learned_words=2)


def test_duplicate_texts_do_not_change_model(spark):
    variants = [f"gronk{vowel}{consonant}" for vowel in "aeiou" for consonant in "lmnr"]
    toxic_texts = [
        f"{generate_text(n, 40)} {insult}"
        for n, insult in enumerate([*variants, *["zorble"] * 20])
    ]
    clean_texts = [
        f"{generate_text(99, 40)} gronkal zorble",
        *(generate_text(n, 40) for n in range(100, 400)),
    ]
    model = fit_model(spark, toxic_texts, clean_texts)
    assert set(model.strengths) - GRAMMAR.triggers == {"gronk*", "zorble"}
    assert fit_model(spark, toxic_texts, clean_texts[:1] * 200 + clean_texts) == model
    assert fit_model(spark, toxic_texts[:1] * 200 + toxic_texts, clean_texts) == model


@pytest.mark.parametrize(("slots", "compared"), [(500_000, 3), (1, 108)])
def test_deduplication_shuffles_only_candidate_duplicates(
    spark, monkeypatch, slots, compared
):
    monkeypatch.setattr(key_filter, "SLOTS", slots)
    edge_case_rows = [
        (0, None),
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (4, "c"),
        (5, "c"),
        (6, "c"),
        (None, "d"),
    ]
    rows = [
        *edge_case_rows,
        (6, None),
        (7, " "),
        *((n, generate_text(n, 9)) for n in range(10, 110)),
    ]
    docs_df = table(spark, rows, "doc_id bigint, text string")
    labels_df = table(
        spark,
        [(n, int(n == 6)) for n in range(110)] + [(6, 0), (None, 1)],
        LABELS_SCHEMA,
    )
    expected_df = (
        docs_df.filter("doc_id IS NOT NULL")
        .selectExpr("text", "doc_id = 6 AS is_toxic")
        .distinct()
    )
    stored_row_counts = []

    class SpyScratchDirectory(ScratchDirectory):
        def store(self, df):
            stored_df = super().store(df)
            stored_row_counts.append(stored_df.count())
            return stored_df

    with SpyScratchDirectory(spark, "copies") as scratch:
        assert_results_equal(
            toxicity._deduplicate_labelled_texts(docs_df, labels_df, scratch).drop(
                "digest"
            ),
            expected_df,
        )
    assert stored_row_counts == [111, compared]


def test_context_and_clean_counts_are_computed_only_for_candidates(spark, monkeypatch):
    toxic_texts = [f"the garden lead{n % 10} zap gronk{n}" for n in range(20)]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "gronky",
        "gronkish zap",
        *(f"the garden lead{n % 10} {generate_text(n, 3)}" for n in range(170)),
    ]
    labelled_df = table(
        spark,
        [(text, text in toxic_texts) for text in toxic_texts + clean_texts],
        "text string, is_toxic boolean",
    )
    words_df, stems_df = toxicity._compute_candidate_stats(labelled_df, 0.1)
    variant_stats = [(f"gronk{n}", 1, 0, 1, 1) for n in range(20)] + [
        ("gronkish", 0, 1, 0, 0),
        ("gronky", 0, 1, 0, 0),
    ]
    assert collect_sorted_rows(words_df) == sorted(
        [*variant_stats, ("zap", 20, 1, 10, 19)]
    )
    assert ("gronk", 19, 2, 19, 19) in collect_sorted_rows(
        stems_df.select(words_df.columns)
    )

    monkeypatch.setattr(key_filter, "SLOTS", 1)
    for filtered_df, unfiltered_df in zip(
        (words_df, stems_df), toxicity._compute_candidate_stats(labelled_df, 0.1)
    ):
        assert unfiltered_df.count() > 10 * filtered_df.count()
        assert (
            toxicity._select_top_words(filtered_df, 0.1, 100)
            == toxicity._select_top_words(unfiltered_df, 0.1, 100)
            != []
        )


@pytest.mark.parametrize("size", [20, 400])
def test_learns_insult_with_few_distinct_contexts_at_any_corpus_size(spark, size):
    toxic_texts = [f"{generate_text(n, 10)} lead{n % 10} gronk" for n in range(size)]
    clean_texts = [
        f"{generate_text(size + n, 10)} lead{n % 10} {'gronk' if n < size // 5 else ''}"
        for n in range(9 * size)
    ]
    assert "gronk" in fit_model(spark, toxic_texts, clean_texts).strengths


def test_does_not_learn_benign_words_from_toxic_near_duplicates(spark):
    texts = [
        f"{generate_text(n, 40)} {'garden' if n % 4 == 0 else ''}" for n in range(400)
    ]
    near_duplicates = [f"{texts[0]} zorble {n}" for n in range(200)]
    model = fit_model(
        spark, [f"{text} zorble" for text in texts[:40]] + near_duplicates, texts[40:]
    )
    assert set(model.strengths) - GRAMMAR.triggers == {"zorble"}


def test_document_length_discounts_ambiguous_word_but_not_builtin_insult(spark):
    texts = [
        f"{generate_text(n, 3000 if 60 <= n < 75 else 40)} {'gronk' if n < 75 else ''}"
        for n in range(400)
    ]
    model = fit_toxicity_model(
        documents(spark, texts),
        table(spark, [(n, int(n < 60)) for n in range(400)], LABELS_SCHEMA),
    )
    long_text = generate_text(9999, 3000)
    scores = collect_by_doc_id(
        model.score(
            documents(
                spark, ["Such a gronk", f"{long_text} gronk", f"{long_text} moron"]
            )
        ),
        "score",
    )
    assert [score >= 0.5 for score in scores] == [True, False, True]


def test_document_length_does_not_discount_unambiguous_learned_word(spark):
    toxic_texts = [
        f"{generate_text(n, 40)} {'gronk' if n % 2 else 'zorble'}" for n in range(120)
    ]
    clean_texts = [f"{generate_text(n, 3000)} gronk" for n in range(120, 135)] + [
        generate_text(n, 40) for n in range(135, 600)
    ]
    long_text = generate_text(9999, 20_000)
    scores = collect_by_doc_id(
        fit_model(spark, toxic_texts, clean_texts).score(
            documents(spark, [f"{long_text} gronk", f"{long_text} zorble"])
        ),
        "score",
    )
    assert [score >= 0.5 for score in scores] == [False, True]


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_query_finds_held_out_toxic_documents(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    results = collect_by_doc_id(
        queries.toxicity_scores(spark, data_dir), "held_out", "score", "predicted"
    )
    assert [row[0] for row in results] == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in range(len(results))
    ]
    labelled_results = [
        (row["toxic"], row["quality"], *results[row["doc_id"]])
        for row in read_stored_rows(data_dir, "labels")
    ]
    labels, quality, _, scores, predicted = np.array(
        [row for row in labelled_results if row[2]]
    ).T
    assert auc(labels, scores) > 0.95 and predicted[labels == 0].mean() < 0.01

    # Some low-quality documents are labelled toxic even though they no longer contain any abusive words.
    is_high_quality = quality == 1
    assert (
        auc(labels[is_high_quality], scores[is_high_quality]) > 0.99
        and predicted[is_high_quality & (labels == 1)].mean() > 0.93
    )
