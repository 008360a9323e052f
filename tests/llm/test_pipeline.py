from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartlake.llm import corpus
from tests.llm.corpora import (
    DOCUMENTS,
    SYLLABLES,
    make_documents,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, create_df

ITEM = generate_text(500, 30)
PASSAGE = generate_text(501, 60)
LONG = generate_text(502, 4000)
CLEAN_DOCS = [
    (n, generate_text(n + 10, 80, lang), lang, "web" if n % 4 else "books")
    for n, lang in enumerate([*SYLLABLES] * 60)
]
INJECTED_DOCS = {
    1001: "12345 ... 678",
    1002: LONG,
    1003: f"{LONG} and one more",
    1004: CLEAN_DOCS[0][1],
    1005: f"{generate_text(503, 200)}\n{PASSAGE}",
    1006: f"{PASSAGE} {generate_text(504, 200)}",
    1007: f"{generate_text(505, 300)} {ITEM} {generate_text(506, 300)}",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *CLEAN_DOCS,
        *((doc_id, text, "north", "web") for doc_id, text in INJECTED_DOCS.items()),
    ]
    make_documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_injected_defects_and_preserves_clean_documents(
    spark, data_dir, monkeypatch
):
    stage_inputs = []

    def capture_input(stage_fn):
        return lambda spark, docs, input_dir: stage_inputs.append(docs) or stage_fn(
            spark, docs, input_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(fn)) for name, fn in corpus_pipeline.STAGES],
    )
    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()

    remaining = dict(INJECTED_DOCS)
    expected_changes = [
        ({1001}, {}),
        ({1003, 1004}, {}),
        (set(), {1005: generate_text(503, 200), 1006: generate_text(504, 200)}),
        ({1007}, {}),
    ]
    for docs, (dropped_ids, trimmed_texts) in zip(
        stage_inputs[1:], expected_changes, strict=True
    ):
        remaining = {
            doc_id: text
            for doc_id, text in (remaining | trimmed_texts).items()
            if doc_id not in dropped_ids
        }
        assert_same_rows(
            docs,
            make_documents(
                spark,
                [
                    *CLEAN_DOCS,
                    *((i, text, "north", "web") for i, text in remaining.items()),
                ],
            ),
        )

    assert {row.doc_id for row in mixed_rows} < {
        row.doc_id for row in stage_inputs[-1].collect()
    }
    assert (
        all((row.rate > 1) == (row.source == "books") for row in mixed_rows)
        and max(row.copy for row in mixed_rows) > 1
    )
    assert len({(row.doc_id, row.copy) for row in mixed_rows}) == len(mixed_rows)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd rows", "no rows"])
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, data_dir, rows
):
    colliding_columns = dict.fromkeys(
        ["score", "fingerprint", "n_removed", "contaminated", "rate", "copy"],
        F.lit("mine"),
    )
    docs = corpus.stage(make_documents(spark, rows).withColumns(colliding_columns))

    def collect_output_ids(stage) -> list:
        result = stage[1](spark, docs, data_dir)
        assert result.dtypes[: len(DOCUMENTS)] == docs.dtypes[: len(DOCUMENTS)]
        return [(row.doc_id,) for row in result.collect()]

    with ThreadPoolExecutor() as pool:
        (
            lang_filter_ids,
            near_dedup_ids,
            substring_dedup_ids,
            decontaminated_ids,
            mixed_ids,
        ) = pool.map(collect_output_ids, corpus_pipeline.STAGES)
    non_blank_ids = [(doc_id,) for doc_id, text in rows if text and text.strip()]
    assert_same_rows(lang_filter_ids, non_blank_ids)
    assert_same_rows(
        near_dedup_ids,
        [
            (doc_id,)
            for doc_id, text in set(rows)
            if doc_id == 9001 or text and text.strip()
        ],
    )
    assert_same_rows(substring_dedup_ids, [row[:1] for row in rows if row[0] != 9007])
    assert_same_rows(decontaminated_ids, [row[:1] for row in rows])
    assert_same_rows(mixed_ids, non_blank_ids)
