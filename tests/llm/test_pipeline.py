"""End-to-end pipeline tests on synthetic data. The toxic word is made up for the tests."""

import pytest

import corpus_pipeline
from rinkstats.session import stage
from tests.comparing import assert_rows_equal
from tests.landing import create_df
from tests.llm.corpora import (
    DOCS_SCHEMA,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(1001, 60)
QUESTION = generate_text(1002, 12)


def create_data_folder(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    doc_rows = [
        (n, text, "xx", None, None if text is None else len(text)) for n, text in rows
    ]
    docs = create_df(
        spark, doc_rows, f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint"
    )
    tables = {
        "documents": with_conflicting_columns(
            docs, "spans", "toxic", "identity", "ids", "decoded"
        ),
        "labels": create_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_df(
            spark, [(1, QUESTION), (None, None)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    texts = {
        n: generate_text(n, 80) + " gruxx gruxx" * (n % 10 == 0) for n in range(120)
    }
    texts |= {
        201: texts[1],
        202: replace_random_words(texts[2], 0, 1),
        203: None,
        204: "",
    }
    texts |= {
        211: f"{generate_text(211, 80)}\n{PASSAGE}",
        212: f"{PASSAGE}!{generate_text(212, 80)}",
        213: PASSAGE,
    }
    texts |= {221: f"{generate_text(221, 40)} {QUESTION}?"}
    labels = [(n, int(n % 10 == 0)) for n in range(100)]
    data_dir = create_data_folder(spark, tmp_path, list(texts.items()), labels)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes = docs.dtypes
    dropped_ids_by_stage = [range(0, 120, 10), [201, 202], [213], [221]]
    for (name, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage
    ):
        docs = stage(transform(spark, docs, data_dir))
        texts = {n: text for n, text in texts.items() if n not in dropped_ids}
        if name == "suffix_array_dedup":
            texts[212] = texts[212].removeprefix(PASSAGE)
        assert docs.dtypes == expected_dtypes
        expected = [
            (n, text, None if text is None else len(text)) for n, text in texts.items()
        ]
        assert_rows_equal(docs.select("doc_id", "text", "n_chars"), expected)

    tokenized = corpus_pipeline.tokenize(spark, docs, data_dir)
    summary = tokenized.selectExpr("doc_id", "n_tokens > 0", "lossless")
    assert_rows_equal(summary, [(n, bool(text), True) for n, text in texts.items()])


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_empty_and_edge_case_inputs(spark, tmp_path, rows):
    result = corpus_pipeline.run(
        spark, create_data_folder(spark, tmp_path, rows, [(None, 1), (3, None)])
    )
    duplicates = {(5, "two  WORDS\r\n"), (None, generate_text(2, 40))}
    assert_rows_equal(
        result.select("doc_id", "lossless"),
        [(n, True) for n, _ in set(rows) - duplicates],
    )
