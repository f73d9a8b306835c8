import random

import pytest

from martsmith.llm.line_dedup import RunLength, delete_repeated_runs
from martsmith.llm.queries import deduplicated_lines
from tests.llm.plain import make_unique_text, read_records, words
from tests.support import create_df, collect_sorted_rows

DOC_SCHEMA = "doc_id long, text string"


def reference_dedup(docs, min_length, longest):
    """Delete previously seen runs that meet ``min_length`` and have at most ``longest`` non-blank lines."""
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        lines, deleted = (text or "").split("\n"), set()
        non_blank = [
            (line_no, line.strip(" \t\v\f\r"))
            for line_no, line in enumerate(lines)
            if words(line)
        ]
        for start in range(len(non_blank)):
            for end in range(start + 1, min(start + longest, len(non_blank)) + 1):
                run = tuple(line for _, line in non_blank[start:end])
                if run in seen and (
                    len(run) >= min_length.lines
                    or len(words(" ".join(run))) >= min_length.words
                ):
                    deleted.update(
                        range(
                            non_blank[start][0],
                            non_blank[end][0] if end < len(non_blank) else len(lines),
                        )
                    )
                seen.add(run)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in deleted
        )
        result.append(
            (
                doc_id,
                deduped_text if deleted else text,
                sum(line_no in deleted for line_no, _ in non_blank),
            )
        )
    return result


@pytest.mark.parametrize(
    "length", [RunLength(1, 50), RunLength(3, 9), RunLength(6, 20)]
)
def test_dedup_matches_reference_on_random_lines(spark, length):
    rng = random.Random(length.lines)
    lines = [
        "",
        " ",
        "a",
        " a\r",
        "b b",
        "c",
        "d",
        make_unique_text("e", 4),
        make_unique_text("f", 9),
    ]
    docs = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for n in rng.sample(range(-99, 999), 80)
    ]
    assert collect_sorted_rows(
        delete_repeated_runs(create_df(spark, DOC_SCHEMA, docs), length)
    ) == reference_dedup(docs, length, longest=25)


def test_dedup_matches_reference_on_corpus(spark, data_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_records(data_dir, "documents")]
    assert collect_sorted_rows(deduplicated_lines(spark, data_dir)) == reference_dedup(
        docs, RunLength(), longest=6
    )


def test_detects_duplicate_run_whose_lines_first_appeared_separately(spark):
    docs = [
        (1, "a\n1\n2\nb\n3\n4\nc"),
        (2, "a\nb\nc"),
        (3, "top\na\n\nb\nc\nend"),
        (4, "a\nb"),
    ]
    deduped_rows = collect_sorted_rows(
        delete_repeated_runs(create_df(spark, DOC_SCHEMA, docs))
    )
    assert deduped_rows[1:] == [(2, "a\nb\nc", 0), (3, "top\nend", 3), (4, "a\nb", 0)]


def test_handles_edge_case_rows_column_collisions_and_long_text(spark):
    passage = make_unique_text("p", 50)
    long_text = make_unique_text("line", 100_000).replace(" ", "\n")
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (5, passage),
        (5, passage),
        (None, passage),
        (8, long_text),
        (9, f"new\n{long_text}"),
    ]
    docs = create_df(
        spark,
        f"{DOC_SCHEMA}, rank string, n_lines_deleted string",
        [(*row, "mine", "too") for row in rows],
    )
    expected = [
        (None, "", 1),
        *[(*row, 0) for row in rows[:5]],
        (8, long_text, 0),
        (9, "new", 100_000),
    ]
    assert collect_sorted_rows(delete_repeated_runs(docs)) == [
        (doc_id, text, "mine", count) for doc_id, text, count in expected
    ]
    assert delete_repeated_runs(docs.limit(0)).collect() == []


def test_keeps_one_copy_of_run_when_doc_ids_tie(spark):
    docs = create_df(spark, DOC_SCHEMA, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    assert collect_sorted_rows(delete_repeated_runs(docs), "n_lines_deleted") == [
        (0,),
        (3,),
    ]
