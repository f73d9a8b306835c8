from pathlib import Path
from urllib.parse import urlsplit

import pytest

from martsmith.llm import batches, steps
from martsmith.llm.jaccard_join import find_similarity_groups
from martsmith.llm.line_dedup import delete_repeated_runs
from martsmith.llm.quality import assess_quality
from martsmith.sources.folders import materialize
from tests.support import get_executed_plan, create_df, collect_sorted_rows, settings


def test_cleanup_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def job():
        intermediate_df = materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert collect_sorted_rows(steps.materialize_and_clean_up(spark, job)) == [
        (0,),
        (1,),
        (2,),
    ]
    assert intermediate_files and not any(
        Path(urlsplit(path).path).exists() for path in intermediate_files
    )


def test_failed_job_restores_session_config(spark):
    with pytest.raises(ZeroDivisionError):
        steps.materialize_and_clean_up(spark, lambda: 1 / 0)
    assert spark.conf.get(steps._SHUFFLE_CLEANUP_CONF) == "false"


def test_default_batch_size_applies_only_when_unset(spark):
    docs = create_df(spark, "text string", [])
    spark.conf.unset(batches._BATCH_SETTING)
    assess_quality(docs)
    assert spark.conf.get(batches._BATCH_SETTING) == str(8 << 20)
    with settings(spark, {batches._BATCH_SETTING: "32m"}):
        assess_quality(docs)
        assert spark.conf.get(batches._BATCH_SETTING) == "32m"


@pytest.mark.parametrize("bound", [0, 100])
def test_broadcast_limit_is_respected_without_changing_results(
    spark, monkeypatch, bound
):
    monkeypatch.setattr(steps, "_MAX_BROADCAST_ENTRIES", bound)
    text = "\n".join("abcdefghijkl")
    docs = create_df(spark, "doc_id long, text string", [(1, text), (2, f"{text}\nm")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = delete_repeated_runs(docs)
        assert ("Broadcast" in get_executed_plan(deduped_df)) == bool(bound)
        assert collect_sorted_rows(deduped_df, "text") == [(text,), ("m",)]
        assert collect_sorted_rows(find_similarity_groups(docs)) == [
            (1, 8, 1),
            (2, 9, 1),
        ]
