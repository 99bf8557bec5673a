import os
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from holdfast.llm import queries
from holdfast.llm.token_counts import (
    CONTACT_PATTERN,
    EDITS_TYPE,
    count_tokens,
    build_regex_edits,
)
from holdfast.llm.tokens import Encoder, Vocabulary
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
)
from tests.support import collect_sorted_rows, read_stored_rows

TEXT_FRAGMENTS = [
    "a",
    "the",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'",
    "12",
    "é",
    "😀",
    "!",
    " ",
    " ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text() | st.none(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(encode, texts))


def test_encodes_very_long_word_without_splitting(encoder, encode):
    text = "the " + "ab" * 600_000
    assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_token_trees_stay_correct_across_rounds_of_random_edits(
    spark, vocabulary, encode
):
    rng = random.Random(0)

    def generate_snippet(fragment_limit: int) -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(fragment_limit)))

    state = [
        (text or "", None)
        for text in [*EDGE_CASE_TEXTS, *(generate_snippet(40) for _ in range(1500))]
    ]
    for _ in range(4):
        rows, expected = [], []
        for doc_id, (text, tree) in enumerate(state):
            offsets = sorted(
                rng.randint(0, len(text)) for _ in range(2 * rng.randrange(4))
            )
            edits = [
                (start, min(end, start + 6), generate_snippet(4))
                for start, end in zip(offsets[::2], offsets[1::2])
            ]
            rows.append((doc_id, text, tree, edits))
            for start, end, replacement in reversed(edits):
                text = text[:start] + replacement + text[end:]
            expected.append((len(encode(rows[-1][1])), len(encode(text)), text))
        docs = table(
            spark,
            rows,
            f"doc_id bigint, text string, tree binary, changes {EDITS_TYPE}",
        )
        counts_df = count_tokens(
            docs, vocabulary, col("changes"), col("tree"), keep_state=True
        )
        actual = collect_by_doc_id(
            counts_df, "tokens_before", "n_tokens", "text", "token_tree"
        )
        assert [row[:3] for row in actual] == expected
        state = [row[2:] for row in actual]


def test_edit_in_long_text_reencodes_only_local_context(spark, vocabulary, encode):
    text = f"{generate_text(0, 40_000)} name@example.org {generate_text(1, 40_000)}"
    row = count_tokens(
        documents(spark, [text]),
        vocabulary,
        build_regex_edits(CONTACT_PATTERN, "someone"),
    ).first()
    assert (row.n_edits, row.n_tokens) == (
        1,
        len(encode(text.replace("name@example.org", "someone"))),
    )
    assert row.reencoded_chars < 40


def test_handles_malformed_edits_and_edge_case_rows(spark, vocabulary):
    rows = [
        (None, None, [(5, 9, "new")]),
        (1, "one two three", [(8, 99, "3"), None, (None, 2, "x"), (-4, 3, None)]),
        (2, "abcdef", [(1, 4, "X"), (2, 5, "Y"), (6, 0, "Z")]),
        (2, "same id", None),
    ]
    docs = table(spark, rows, f"doc_id bigint, text string, changes {EDITS_TYPE}")
    counts_df = count_tokens(docs, vocabulary, col("changes"), keep_state=True).select(
        "doc_id", "n_edits", "text"
    )
    assert collect_sorted_rows(counts_df) == [
        (None, 1, "new"),
        (1, 2, " two 3"),
        (2, 0, "same id"),
        (2, 3, "aXYfZ"),
    ]
    assert count_tokens(documents(spark, []), vocabulary).count() == 0


def test_query_matches_token_counts_of_masked_texts(spark, medium_dir, encode):
    texts = [row["text"] for row in read_stored_rows(medium_dir, "documents")]
    masked = [
        re.subn(CONTACT_PATTERN, "[CONTACT]", text, flags=re.ASCII) for text in texts
    ]
    actual = collect_by_doc_id(
        queries.token_counts(spark, medium_dir), "tokens_before", "n_tokens", "n_edits"
    )
    assert actual == [
        (len(encode(text)), len(encode(masked_text)), num_edits)
        for text, (masked_text, num_edits) in zip(texts, masked)
    ]
    assert any(num_edits for _, num_edits in masked)
