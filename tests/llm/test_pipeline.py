import zlib

import numpy as np

import corpus_pipeline
from holdfast.llm.corpus import SCHEMAS, read_corpus_table
from holdfast.llm.tokens import TOKEN_ID
from holdfast.operators.frames import create_literal_df
from tests.llm.texts import collect_by_doc_id, mutate_text, generate_text, table
from tests.support import collect_sorted_rows


def write_corpus(
    spark, corpus_dir, documents: list[tuple], benchmark_items: list[str]
) -> str:
    create_literal_df(spark, documents, SCHEMAS["documents"]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_literal_df(
        spark, enumerate(benchmark_items), SCHEMAS["benchmark"]
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, workspace, encode):
    benchmark_item = generate_text(100, 25)
    original = generate_text(101, 200)
    # The password is a dummy value for this test.
    texts = [
        None,
        "",
        "1234 !!",
        original,
        original,
        mutate_text(original, 0, 2),
        f"{generate_text(102, 300)} {benchmark_item}",
    ]
    texts += [
        f"{generate_text(103, 30)} password: hunter2hunter2",
        generate_text(104, 40_000),
        *(generate_text(n, 50) for n in range(20)),
    ]
    rows = [
        (n, text, None if n % 7 == 0 else "aa", None, None)
        for n, text in enumerate(texts)
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*rows, rows[-1], (None, "kalo", "aa", "web", 4)],
        [benchmark_item],
    )
    pieces = corpus_pipeline.run(spark, corpus_dir, workspace.root).collect()

    def get_doc_ids(stage: str) -> list[int]:
        assert (
            workspace.read_table(stage).dtypes
            == read_corpus_table(spark, corpus_dir, "documents").dtypes
        )
        return [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                workspace.read_table(stage).select("doc_id")
            )
        ]

    assert get_doc_ids("language_id") == [None, *range(3, 29), 28]
    assert get_doc_ids("near_duplicates") == [3, *range(6, 29)]
    assert (
        get_doc_ids("decontamination")
        == get_doc_ids("secret_scan")
        == [3, *range(7, 29)]
    )
    texts[7] = f"{generate_text(103, 30)} [REDACTED]"
    assert collect_by_doc_id(workspace.read_table("secret_scan"), "text", "n_chars")[
        1
    ] == (texts[7], len(texts[7]))
    for doc_id in get_doc_ids("secret_scan"):
        doc_pieces = sorted(piece for piece in pieces if piece.doc_id == doc_id)
        assert np.frombuffer(
            b"".join(piece.ids for piece in doc_pieces), TOKEN_ID
        ).tolist() == [*encode(texts[doc_id]), 0]
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


def test_stages_preserve_extra_columns(spark, tmp_path):
    rows = [(n, generate_text(n, 20), "aa", "web", 0) for n in range(5)]
    corpus_dir = write_corpus(spark, tmp_path, rows, [])
    docs = table(spark, rows, SCHEMAS["documents"])
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        assert collect_sorted_rows(
            stage(spark, docs, corpus_dir).drop("n_chars")
        ) == collect_sorted_rows(docs.drop("n_chars"))


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
