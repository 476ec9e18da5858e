"""Tests for cleanup of the corpus pipeline's intermediate files."""

import corpus_pipeline
from earshot.sources import filesystem
from tests.llm.support import create_test_df
from tests.support.frames import rows


def test_only_source_and_current_stage_input_remain_on_disk(
    spark, tmp_path, monkeypatch
):
    create_test_df(spark, [(1, "one"), (2, "two")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    input_paths, exists_by_stage = [], []

    def passthrough_stage(spark, docs, data_dir):
        input_paths.append(docs.inputFiles()[0])
        exists_by_stage.append([filesystem.exists(spark, path) for path in input_paths])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", passthrough_stage)] * 4)
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert rows(result_df, "doc_id", "text") == [(1, "one"), (2, "two")]
    assert exists_by_stage[-1] == [True, False, False, True]
