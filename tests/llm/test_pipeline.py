"""End-to-end tests of the five-stage pipeline. The injected documents and email are synthetic."""

import pytest

import corpus_pipeline
from tallyhouse.llm.queries import read_table
from tallyhouse.sources.scratch import materialize
from tests.llm.support import make_documents_df, replace_words
from tests.support import values


def iter_stage_results(spark, docs_df, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        yield docs_df


@pytest.fixture(scope="module")
def good_texts(spark, corpus_dir):
    docs_df, labels_df = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    candidates_df = docs_df.where("n_chars > 2000 AND text NOT RLIKE '[0-9]'")
    high_quality_df = candidates_df.join(labels_df.where("quality = 1"), "doc_id")
    return [
        row.text
        for row in high_quality_df.dropDuplicates(["lang"]).orderBy("lang").take(3)
    ]


def test_each_stage_processes_previous_stage_output(
    spark, corpus_dir, good_texts, library_tokenizer
):
    first, second, third = good_texts
    rows = [
        (1, first),
        (1, first),
        (2, first.upper().replace(" ", "!! ")),
        (3, first.replace(" ", "  ")),
        (4, replace_words(first, 50)),
        (5, f"{second} ann@example.org"),
        (6, None),
        (7, ""),
        (None, third),
    ]
    docs_df = make_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    *stage_dfs, plan_df = iter_stage_results(spark, docs_df, corpus_dir)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert [[doc_id for (doc_id,) in values(df, "doc_id")] for df in stage_dfs] == [
        [1, 1, 3, 4, 5, 6, 7, None],
        [1, 4, 5, 6, None],
        [1, 5, 6, None],
        [1, 5, 6, None],
    ]
    texts = {1: first, 5: f"{second} <EMAIL>", 6: None, None: third}
    expected = [(doc_id, text, text and len(text)) for doc_id, text in texts.items()]
    assert values(stage_dfs[-1], "doc_id", "text", "n_chars") == expected
    assert dict(plan_df.groupBy("doc_id").sum("n_tokens").collect()) == {
        doc_id: len(library_tokenizer.encode(text or "").ids)
        for doc_id, text in texts.items()
    }


def test_handles_empty_input(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, corpus_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
