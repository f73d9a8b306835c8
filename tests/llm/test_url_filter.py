import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martsmith.llm.queries import URL_RULES, url_verdicts
from martsmith.llm.url_filter import classify_urls
from martsmith.llm.url_model import TrainingConfig, UrlModel, train_url_model
from tests.llm.plain import read_records
from tests.support import get_executed_plan, create_df, collect_sorted_rows


def reference_match_rule(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    rule_parts = {rule: rule.split("/", 1) for rule in URL_RULES}
    matching_rules = [
        rule
        for rule, (domain, path_prefix) in rule_parts.items()
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}")
    ]
    return host, path, max(matching_rules, key=len, default=None)


def reference_log_likelihood(examples, url, config):
    def get_char_contexts(text):
        padded = "\x02" * config.order + text.encode().lower().decode() + "\x03"
        positions = range(config.order, len(padded))
        return [
            (
                padded[pos],
                [padded[pos - length : pos] for length in range(config.order + 1)],
            )
            for pos in positions
        ]

    transition_counts = defaultdict(Counter)
    log_likelihood = 0.0
    for character, contexts in (
        pair for example in examples for pair in get_char_contexts(example)
    ):
        for context in contexts:
            transition_counts[context][character] += 1
    for character, contexts in get_char_contexts(url):
        probability = 1 / 256
        for counts in (transition_counts[context] for context in contexts):
            if counts.total() >= config.min_context_count:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        log_likelihood += math.log(probability)
    return log_likelihood / len(get_char_contexts(url))


def generate_labelled_urls(seed, count):
    """Generate synthetic ``(url, accepted)`` pairs, labelling legitimate URLs True and spam URLs False."""
    rng = random.Random(seed)
    words_by_label = {
        True: ["news", "library", "science", "city", "garden"],
        False: ["casino", "xx", "win", "free", "777", "city"],
    }
    labels = [rng.random() < 0.8 for _ in range(count)]
    return [
        (
            "https://{}-{}.example/{}/{}".format(
                *rng.choices(words_by_label[label], k=3), rng.randrange(999)
            ),
            label,
        )
        for label in labels
    ]


def test_scores_match_reference_smoothed_markov_model(spark):
    config = TrainingConfig(order=3, min_context_count=4)
    examples = create_df(
        spark,
        "url string, accepted boolean",
        [*generate_labelled_urls(1, 120) * 2, (None, True), ("x", None)],
    )
    train_rows = set(
        collect_sorted_rows(
            examples.dropna().where(
                F.pmod(F.xxhash64("url"), F.lit(config.holdout)) != 0
            )
        )
    )
    urls = ["https://NEWS-win.example/city/1", "", "ftp://é😀\n/unseen"]
    predictions = classify_urls(
        create_df(spark, "url string", [(url,) for url in urls]),
        {},
        train_url_model(examples, config),
    )
    for url, score in collect_sorted_rows(predictions, "url", "score"):
        accept_log_likelihood, reject_log_likelihood = (
            reference_log_likelihood(
                [u for u, accepted in train_rows if accepted == label], url, config
            )
            for label in (True, False)
        )
        assert score == pytest.approx(
            accept_log_likelihood - reject_log_likelihood, abs=1e-6
        )


def test_predictions_on_unseen_urls_are_accurate_and_calibrated(spark):
    train_rows = generate_labelled_urls(2, 1500)
    model = train_url_model(
        create_df(spark, "url string, accepted boolean", train_rows)
    )
    test_df = create_df(
        spark,
        "url string, accepted boolean",
        set(generate_labelled_urls(3, 500)) - set(train_rows),
    )
    predictions = classify_urls(test_df, {}, model).collect()
    assert sum(
        (row.verdict == "allow") == row.accepted for row in predictions
    ) >= 0.97 * len(predictions)
    assert sum((row.p_accept - row.accepted) ** 2 for row in predictions) <= 0.03 * len(
        predictions
    )


def test_model_save_and_load_preserves_predictions(spark, tmp_path):
    examples = create_df(
        spark, "url string, accepted boolean", generate_labelled_urls(4, 200)
    )
    model = train_url_model(examples, TrainingConfig(order=2))
    model.save(str(tmp_path))
    loaded = UrlModel.load(spark, str(tmp_path))
    assert collect_sorted_rows(
        classify_urls(examples, {}, loaded)
    ) == collect_sorted_rows(classify_urls(examples, {}, model))


def test_all_pages_are_classified_without_python_udfs_and_rules_override_model(
    spark, data_dir
):
    result = url_verdicts(spark, data_dir)
    rows = sorted(result.collect())
    assert [row[:4] for row in rows] == sorted(
        (page["page_id"], *reference_match_rule(page["url"]))
        for page in read_records(data_dir, "pages")
    )
    assert all(
        row.verdict
        == URL_RULES.get(row.rule, "allow" if row.p_accept >= 0.5 else "block")
        for row in rows
    )
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))


def test_handles_edge_case_urls_and_column_collisions(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "HTTP://A.Example.NET/en/x?y",
        "http://example.net/EN/",
        "http://badexample.net/en/",
    ]
    urls += [
        "http://a.net",
        "http://a.net?x/",
        "http://a.net:80/",
        "http://net/#",
        "x://É.org/fr/a\nb",
        "a://b://c.net/",
    ]
    urls += [
        "http://example.com/de/" + "long" * 100_000,
        "http://same.net/",
        "http://same.net/",
    ]
    pages_df = create_df(
        spark,
        "page_id long, url string, verdict int, fit string",
        [(None, url, 1, "mine") for url in urls],
    )
    predictions = classify_urls(pages_df, URL_RULES).collect()
    assert Counter(
        (row.url, row.host, row.path, row.rule) for row in predictions
    ) == Counter((u, *reference_match_rule(u)) for u in urls)
    assert all(
        row.fit == "mine" and row.verdict in ("allow", "block") for row in predictions
    )
    assert classify_urls(pages_df.limit(0), URL_RULES).collect() == []


def test_longer_host_breaks_rule_tie_and_single_class_model_blocks_nothing(spark):
    urls_df = create_df(
        spark, "url string", [("http://ab.org/fr/",), ("http://ab.com/fr/",)]
    )
    predictions = classify_urls(urls_df, {"org/fr/": "allow", "ab.org/": "block"})
    assert collect_sorted_rows(predictions, "rule", "verdict", "p_accept") == [
        (None, "allow", 0.5),
        ("ab.org/", "block", 0.5),
    ]
