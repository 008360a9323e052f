"""Contract tests for all document operators: empty input, edge-case rows, column name collisions and query plans."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm import corpus, domains, kneser_ney, language_id
from cartlake.llm.__main__ import main
from cartlake.llm.decontamination import flag_contaminated
from cartlake.llm.fingerprints import add_fingerprints
from cartlake.llm.mixing import mix_to_targets
from cartlake.llm.quality import score_quality
from cartlake.llm.simhash import near_duplicate_groups
from cartlake.llm.substring_dedup import remove_repeated_windows
from cartlake.llm.suffix_dedup import remove_repeats
from cartlake.llm.token_counts import count_tokens
from cartlake.operators import lineage
from tests.llm.corpora import make_documents, edge_case_rows, generate_text
from tests.support import assert_same_rows

OPERATORS = {
    "suffix_dedup": (remove_repeats, ["n_bytes", "n_removed", "removed_spans", "kept"]),
    "substring_dedup": (remove_repeated_windows, ["n_words", "n_removed", "kept_text"]),
    "simhash": (near_duplicate_groups, ["fingerprint", "component_id"]),
    "quality": (
        lambda docs: score_quality(docs, kneser_ney.train(docs)),
        ["n_words", "perplexity", "threshold", "keep"],
    ),
    "token_counts": (count_tokens, ["n_pretokens", "n_tokens"]),
    "language_id": (
        lambda docs: language_id.identify_language(docs, language_id.train(docs)),
        ["lang_pred", "score"],
    ),
    "fingerprints": (add_fingerprints, ["sketch", "fingerprint"]),
    "decontamination": (
        lambda docs: flag_contaminated(
            docs, docs.where("doc_id = 9007").selectExpr("doc_id AS item_id", "text")
        ),
        ["contaminated", "item_ids", "containment"],
    ),
    "mixing": (
        lambda docs: mix_to_targets(
            docs, domains.train(docs, "source"), declared="source"
        ),
        ["n_tokens", "posterior", "rate", "copies"],
    ),
}
INTERNAL_COLUMN_NAMES = "key_id key_text key_id_ marks result runs words label draw count language width hash row a.b".split()
ROWS = [
    *edge_case_rows(),
    (1, generate_text(1, 99), "north", "web"),
    (2, generate_text(2, 99, "south"), "south", "books"),
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected test cases concurrently, since a single case leaves most cores idle."""

    def run_case(name: str, size: int) -> list:
        operator, added_columns = OPERATORS[name]
        colliding_columns = [
            F.lit("mine").alias(column.upper())
            for column in (*INTERNAL_COLUMN_NAMES, *added_columns)
        ]
        return operator(
            make_documents(spark, ROWS[:size]).select("*", *colliding_columns)
        ).collect()

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_cases = [
        item.callspec.params for item in module_items if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["size"]): pool.submit(run_case, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("size", [len(ROWS), 0], ids=["odd rows", "no rows"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(results, name, size):
    actual = results[name, size].result()
    added_columns = OPERATORS[name][1]
    assert_same_rows(
        [(row.doc_id, row.text) for row in actual], [row[:2] for row in ROWS[:size]]
    )
    for row in actual:
        values = {column.lower(): value for column, value in zip(row.__fields__, row)}
        assert (
            len(values)
            == len(row)
            == 5 + len(INTERNAL_COLUMN_NAMES) + len(added_columns)
        )
        assert {column for column, value in values.items() if value == "mine"} == set(
            INTERNAL_COLUMN_NAMES
        )


@pytest.mark.parametrize("name", ["fingerprints", "decontamination", "mixing"])
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, monkeypatch, capsys, name
):
    original_stage = lineage.stage

    def explain_and_stage(df: DataFrame, **options) -> DataFrame:
        df.explain()
        return original_stage(df, **options)

    monkeypatch.setattr(lineage, "stage", explain_and_stage)
    OPERATORS[name][0](make_documents(spark, ROWS[-2:])).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_stratified_sample_is_bounded_and_independent_of_duplicates_and_partitioning(
    spark,
):
    rows = [(None, f"text {i}", "large") for i in range(500)] + [
        (1, "one", "small"),
        (2, "two", None),
    ]
    samples = [
        corpus.stratified_sample(docs, F.col("lang"), 20).collect()
        for docs in (
            make_documents(spark, rows, 1),
            make_documents(spark, rows + rows[:1] * 5000, 7),
        )
    ]
    assert_same_rows(*samples)
    assert sorted(row.label for row in samples[0]) == ["large"] * 20 + ["small"]


def test_cli_saves_query_result(spark, data_root, tmp_path):
    main(
        [
            "document_fingerprints",
            str(data_root / "sf0.001"),
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "saved")).where("fingerprint != ''").count()
        == 200
    )
