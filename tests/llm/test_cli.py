import pytest

from martsmith.llm.cli import main
from martsmith.llm.tool_calls import MESSAGES, TOOLS
from tests.llm.plain import make_unique_text
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def chain(spark, tmp_path):
    """Provide a function that runs CLI jobs in sequence, each on the previous output, and returns the final output."""

    def run(df, *commands):
        input_path = f"{tmp_path}/source"
        df.write.parquet(input_path)
        for job, *options in map(str.split, commands):
            main([job, input_path, f"{tmp_path}/{job}", *options])
            input_path = (
                f"{tmp_path}/{job}/manifest"
                if job == "archive-pages"
                else f"{tmp_path}/{job}"
            )
        return spark.read.parquet(input_path)

    return run


def test_documents_are_cleaned_mixed_encoded_and_decoded(spark, tmp_path, chain):
    # The password is a dummy test value.
    texts = [
        f"menu\n{make_unique_text('a', 9)}",
        f"menu\n{make_unique_text('b', 9)} password=madeup",
        f"{make_unique_text('a', 9)} too",
        "short",
    ]
    docs = create_df(
        spark,
        "doc_id long, text string, source string",
        [(*row, "web") for row in enumerate(texts)],
    )
    create_df(spark, "source string, weight double", [("web", 1.0)]).write.parquet(
        f"{tmp_path}/weights"
    )
    result = chain(
        docs,
        "filter-quality --min-words 5",
        "dedup-lines --lines 1",
        "dedup-documents --shingle-words 1",
        "mask-secrets",
        f"mix-sources --weights {tmp_path}/weights --budget 2 --max-repeats 2",
        "encode",
        "decode",
    )
    assert (
        collect_sorted_rows(result, "doc_id", "text")
        == [(0, texts[0])] * 2
        + [(1, f"{make_unique_text('b', 9)} password=[SECRET]")] * 2
    )


def test_pages_are_classified_by_url_archived_and_read_back(spark, tmp_path, chain):
    pages = create_df(
        spark,
        "page_id long, url string, html string",
        [(1, "http://a.example/x", "<p>")],
    )
    chunks = chain(
        pages,
        "judge-urls --allow example --block a.example/x",
        "archive-pages",
        "read-archives",
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/judge-urls"), "verdict"
    ) == [("block",)]
    assert collect_sorted_rows(chunks, "chunk") == [(b"<p>",)]


def test_dedup_embeddings_uses_threshold_option(spark, chain):
    vectors = create_df(
        spark,
        "vec_id long, embedding array<double>",
        [(1, [1.0, 0.0]), (2, [1.0, 0.4])],
    )
    assert collect_sorted_rows(
        chain(vectors, "dedup-embeddings --threshold 0.9"), "vec_id", "kept"
    ) == [(1, True), (2, False)]


def test_format_chats_outputs_json(spark, tmp_path, chain):
    # The chat is synthetic test data.
    messages = MESSAGES.of(
        spark, [{"conv_id": 1, "turn": 0, "role": "user", "text": "Hello"}]
    )
    TOOLS.of(spark).write.parquet(f"{tmp_path}/tools")
    chats = chain(messages, f"format-chats --tools {tmp_path}/tools")
    assert collect_sorted_rows(chats, "json") == [
        ('{"messages":[{"content":"Hello","role":"user"}]}',)
    ]
