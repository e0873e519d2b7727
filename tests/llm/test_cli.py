"""End-to-end CLI test from pages to sharded sequences. The pages and email address are synthetic."""

from tallyhouse.llm import cli
from tests.support import values

END_OF_TEXT_ID = 50_256


def test_pipeline_runs_end_to_end(spark, tmp_path, monkeypatch, library_tokenizer):
    monkeypatch.setattr(cli, "create_session", lambda _cores: spark)
    page = "<nav>Home</nav><p>Write to ann@example.org today."
    rows = [(1, "one", page), (2, "two", page), (3, "three", "Not restored.")]
    spark.createDataFrame(rows, ["page_id", "url", "html"]).write.parquet(
        f"{tmp_path}/0"
    )
    commands = [
        ["archive"],
        ["restore", "--where", "page_id < 3"],
        ["extract"],
        ["dedup"],
        ["redact"],
        ["pack", "--end-id", str(END_OF_TEXT_ID), "--lengths", "10", "20"],
        ["shard", "--shards", "1", "--keys", "sequence_id"],
    ]
    for step, (command, *options) in enumerate(commands):
        cli.main([command, f"{tmp_path}/{step}", f"{tmp_path}/{step + 1}", *options])

    ids = library_tokenizer.encode("Write to <EMAIL> today.").ids
    result_df = spark.read.parquet(f"{tmp_path}/{len(commands)}")
    padded_ids = ids + [END_OF_TEXT_ID] * (10 - len(ids))
    assert values(result_df, "input_ids", "pieces.doc_id", "shard") == [
        (padded_ids, [1], "shard-00000")
    ]
