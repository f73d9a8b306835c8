"""Classify URLs with allow and block rules, falling back to a character-level model when no rule matches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.url_model import UrlModel, train_url_model
from martsmith.llm.words import ascii_lower
from martsmith.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return a struct of the longest ``rule`` matching ``host`` and ``path`` and its ``verdict``, or null if none."""
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    ):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(f"The verdict of {rule} must be {ALLOW} or {BLOCK}")
        host, slash, path = rule.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(
            ascii_lower(F.lit(f".{host}"))
        )
        rule_matches = host_matches & F.col("path").startswith(slash + path)
        cases.append(
            F.when(
                rule_matches,
                F.struct(
                    F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
                ),
            )
        )
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _apply_rules(df: DataFrame, rules: Mapping[str, str], url: str) -> DataFrame:
    urls = df.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col(url).cast("string"), F.lit("")).alias("url"),
    )
    host, path = (F.regexp_extract("url", _HOST_AND_PATH, group) for group in (1, 2))
    return urls.withColumns({"host": ascii_lower(host), "path": path}).withColumn(
        "fit", _longest_matching_rule(rules)
    )


def build_training_examples(
    df: DataFrame, rules: Mapping[str, str], url: str = "url"
) -> DataFrame:
    """Return examples for ``train_url_model``: each ``url`` that matches a rule, with its ``accepted`` label."""
    return (
        _apply_rules(df, rules, url)
        .filter("fit IS NOT NULL")
        .selectExpr("url", f"fit.verdict = '{ALLOW}' AS accepted")
    )


def classify_urls(
    df: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    url: str = "url",
) -> DataFrame:
    """Add or replace the columns ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``p_accept``.

    ``rules`` maps a host with an optional path prefix, like ``example.org/fr/``, to ``allow`` or ``block``. A
    rule matches its host and all subdomains. The longest rule takes precedence, with ties broken by the longer
    host. If no rule matches, a URL is blocked when ``p_accept`` is below 0.5. The default model is trained on the
    rows that match a rule.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the path
    continues up to ``?`` or ``#``. Without ``://`` both are empty. A null URL is treated as an empty string. URLs
    are scored without truncation. All rows are preserved, and identical URLs get the same verdict.
    """
    model = model or train_url_model(build_training_examples(df, rules, url))
    with_rules = _apply_rules(df, rules, url).withColumn("url_hash", F.xxhash64("url"))
    p_accept = 1 / (1 + F.exp(-model.slope * (F.col("score") - model.cutoff)))
    new_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("fit.rule"),
        "verdict": F.coalesce(
            "fit.verdict", F.when(p_accept < 0.5, BLOCK).otherwise(ALLOW)
        ),
        "score": F.col("score"),
        "p_accept": p_accept,
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in new_cols
    ]
    scored = lookup(with_rules, model.scores(with_rules), "url_hash")
    return scored.select(
        *passthrough_cols, *(column.alias(name) for name, column in new_cols.items())
    )
