import re

import pytest

from holdfast.llm import decontamination, queries
from holdfast.llm.decontamination import find_contaminated_pairs, drop_contaminated
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    table,
)
from tests.support import collect_sorted_rows, read_stored_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_overlaps(
    texts: list[str | None], items: list[str | None]
) -> list[tuple]:
    def get_ngrams(text: str | None, width: int) -> set:
        words = [
            normalized
            for word in (text or "").split(" ")
            for part in word.split("\n")
            if (normalized := normalize_word(part))
        ]
        return {tuple(words[n : n + width]) for n in range(len(words) - width + 1)}

    def normalize_word(word: str) -> str:
        return re.sub(r"[\W_]", "", word.casefold())

    widths = [
        max((width for width in range(1, 6) if get_ngrams(item, width)), default=0)
        for item in items
    ]
    doc_ngrams_by_width = {
        width: [get_ngrams(text, width) for text in texts]
        for width in set(widths) - {0}
    }
    return sorted(
        (doc_id, item_id, len(item_ngrams), len(item_ngrams & doc_ngrams))
        for item_id, (item_ngrams, width) in enumerate(
            (get_ngrams(item, width), width) for item, width in zip(items, widths)
        )
        for doc_id, doc_ngrams in enumerate(doc_ngrams_by_width.get(width, []))
        if 100 * len(item_ngrams & doc_ngrams) >= 75 * len(item_ngrams)
    )


@pytest.mark.parametrize("block_shingles", [10**6, 300])
def test_decontamination_matches_brute_force(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(decontamination, "BLOCK_SHINGLES", block_shingles)
    items = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([3, 5, 8, 14, 20, 33, 60, 61, 400])
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(20, 50_000)} {items[3]} {generate_text(21, 50_000)}",
        items[4].upper().replace(" ", "!! | "),
    ]
    texts += [
        f"{generate_text(n, 40)} {mutate_text(item, n, n % 4)} {generate_text(-n, 9)}"
        for item in items
        for n in range(30, 38)
    ]
    items += [None, "", "...", items[3]]
    docs = documents(spark, texts)
    benchmark = table(spark, [*enumerate(items), (0, items[0])], ITEMS_SCHEMA)

    expected = brute_force_overlaps(texts, items)
    assert (
        collect_sorted_rows(
            find_contaminated_pairs(docs, benchmark).drop("containment")
        )
        == expected
    )
    assert {(len(EDGE_CASE_TEXTS), 3), (len(EDGE_CASE_TEXTS) + 1, 4)} <= {
        match[:2] for match in expected
    }
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert {row.doc_id for row in clean_docs.collect()} == set(range(len(texts))) - {
        match[0] for match in expected
    }


def test_checks_rows_independently_and_handles_empty_tables(spark):
    leaked_text = generate_text(0, 20)
    docs = table(
        spark,
        [(None, leaked_text), (1, leaked_text), (1, leaked_text), (1, "clean")],
        "doc_id bigint, text string",
    )
    items = table(spark, [(None, leaked_text)], ITEMS_SCHEMA)
    assert [
        row[0] for row in collect_sorted_rows(find_contaminated_pairs(docs, items))
    ] == [None, 1, 1]
    assert drop_contaminated(docs, table(spark, [], ITEMS_SCHEMA)).count() == 4
    assert find_contaminated_pairs(documents(spark, []), items).count() == 0


def test_query_finds_contamination_in_sample_corpus(spark, small_dir):
    texts, items = (
        [row["text"] for row in read_stored_rows(small_dir, name)]
        for name in ("documents", "benchmark")
    )
    actual = collect_sorted_rows(
        queries.benchmark_decontamination(spark, small_dir).drop("containment")
    )
    assert actual and actual == brute_force_overlaps(texts, items)
