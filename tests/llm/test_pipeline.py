import pyarrow as pa

from corpus_pipeline import STAGES, run
from orderloom.llm.__main__ import main
from orderloom.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_table,
    make_random_text,
    write_tables,
)

BENCHMARK = pa.table({"item_id": [1], "text": [make_random_text(9, 15)]})


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The email address is synthetic.
    texts = [
        make_random_text(1, 80),
        "spam and eggs " * 30,
        make_random_text(1, 80) + " again",
        f"{make_random_text(2, 80)} {make_random_text(9, 12)}",
        f"{make_random_text(3, 80)} someone@example.org",
        None,
    ]
    rows = run(
        spark,
        write_tables(
            tmp_path, documents=make_documents_table(texts), benchmark=BENCHMARK
        ),
    ).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == [
        (0, texts[0]),
        (4, f"{make_random_text(3, 80)} [EMAIL]"),
    ]
    assert all(row.n_chars == len(row.text) for row in rows)


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(1, 60),
        make_random_text(1, 60),
        make_random_text(2, 60),
    ]
    nulls = [None] * len(texts)
    docs = make_documents_df(
        spark, texts, ids=[*range(8), 8, 8, None], langs=nulls, sources=nulls
    )
    results = [
        materialize(stage(spark, docs, write_tables(tmp_path, benchmark=BENCHMARK)))
        for _, stage in STAGES
    ]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert [result.count() for result in results] == [3, 10, 11, 11, 8]


def test_empty_table_produces_empty_mix(spark, tmp_path):
    assert run(
        spark,
        write_tables(tmp_path, documents=make_documents_table([]), benchmark=BENCHMARK),
    ).isEmpty()


def test_job_runs_from_cli(spark, tmp_path):
    source_dir = write_tables(tmp_path, documents=make_documents_table(["a b c"]))
    main(
        [
            "repetition_report",
            "--source",
            source_dir,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).first().n_words == 3
