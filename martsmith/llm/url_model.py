"""Two character-level language models, for accepted and rejected URLs, using only DataFrame operations.

Each is a variable-order Markov model: a character is predicted from the longest sufficiently frequent context,
interpolated with all shorter ones by Witten-Bell smoothing. The models are tables that are joined and never
collected to the driver, so they can be of any size.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.words import ascii_lower
from martsmith.operators.joins import lookup
from martsmith.sources.folders import materialize

_CLASSES = ("accepted", "rejected")
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
# Log-likelihoods are summed as fixed-point integers so that the result doesn't depend on row order.
_FIXED_POINT_SCALE = 1_000_000
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the URL model.

    Contexts have up to ``order`` characters and need at least ``min_context_count`` occurrences in a class.
    One in ``holdout`` URLs is held out from the counts and used to calibrate the score.
    """

    order: int = 4
    min_context_count: int = 5
    holdout: int = 5


def _extract_ngrams(urls: DataFrame, order: int, key: str) -> DataFrame:
    """Return the ``key`` column and the n-gram ending at each character of ``url``, including the end marker."""
    padded = F.concat(F.lit(_START * order), ascii_lower(F.col("url")), F.lit(_END))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    return urls.select(key, F.explode(ngrams).alias("gram"))


def _with_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    lengths = ngrams.selectExpr("*", f"explode(sequence(1, {order + 1})) AS length")
    return lengths.selectExpr(
        "*",
        "right(gram, length) AS ending",
        "substring(gram, -length, length - 1) AS context",
    )


def _log_likelihood(label: str) -> str:
    """Build SQL that reduces ``steps``, from the empty context to the longest, to a character's log-probability."""
    count = f"coalesce(step.{label}, 0)"
    total = f"step.{label}_total"
    n_distinct = f"step.{label}_kinds"
    interpolated = f"coalesce(({count} + {n_distinct} * shorter) / ({total} + {n_distinct}), shorter)"
    return f"ln(aggregate(steps, {_UNSEEN_CHAR_PROBABILITY}D, (shorter, step) -> {interpolated}))"


@dataclass(frozen=True)
class UrlModel:
    """Per-class counts of n-grams (``endings``) and their ``contexts``, with score calibration parameters.

    The log-odds that a URL belongs to the accepted class are ``slope * (score - cutoff)``.
    """

    endings: DataFrame
    contexts: DataFrame
    order: int
    cutoff: float = 0.0
    slope: float = 1.0

    def scores(self, urls: DataFrame) -> DataFrame:
        """Return each distinct URL's ``url_hash`` and ``score``, its mean log-likelihood ratio per character."""
        ngrams = _extract_ngrams(
            urls.withColumn("url_hash", F.xxhash64("url")), self.order, "url_hash"
        )
        suffixes = _with_suffixes(ngrams.select("gram").distinct(), self.order)
        counts = lookup(
            lookup(suffixes, self.endings, "ending"), self.contexts, "context"
        )
        step = F.struct(
            *(
                name
                for name in counts.columns
                if name not in ("gram", "ending", "context")
            )
        )
        log_ratio = f"bigint(round({_FIXED_POINT_SCALE} * ({' - '.join(map(_log_likelihood, _CLASSES))}))) AS difference"
        ngram_steps = counts.groupBy("gram").agg(
            F.sort_array(F.collect_list(step)).alias("steps")
        )
        scored = lookup(
            ngrams,
            materialize(ngram_steps.selectExpr("gram", log_ratio)),
            "gram",
            "inner",
        )
        return scored.groupBy("url_hash").agg(
            F.expr(f"sum(difference) / count(*) / {_FIXED_POINT_SCALE} AS score")
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory. Settings are written last so that a partial write can't be loaded."""
        settings = (
            F.lit(getattr(self, name)).alias(name)
            for name in ("order", "cutoff", "slope")
        )
        self.endings.write.parquet(f"{path}/endings")
        self.contexts.write.parquet(f"{path}/contexts")
        self.endings.sparkSession.range(1).select(*settings).write.parquet(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UrlModel":
        """Load a saved model so that later crawls can be scored consistently."""
        settings = spark.read.parquet(f"{path}/settings").first().asDict()
        return cls(
            spark.read.parquet(f"{path}/endings"),
            spark.read.parquet(f"{path}/contexts"),
            **settings,
        )


def _fit_ngram_counts(examples: DataFrame, config: TrainingConfig) -> UrlModel:
    by_ngram = _extract_ngrams(examples, config.order, "accepted").groupBy("gram")
    ngram_counts = by_ngram.agg(
        F.expr("count_if(accepted) AS accepted"),
        F.expr("count_if(NOT accepted) AS rejected"),
    )
    by_suffix = _with_suffixes(ngram_counts, config.order).groupBy("context", "ending")
    suffix_counts = materialize(
        by_suffix.agg(*(F.sum(label).alias(label) for label in _CLASSES))
    )
    totals = [
        f"if(sum({c}) >= {max(1, config.min_context_count)}, sum({c}), NULL) AS {c}_total"
        for c in _CLASSES
    ]
    distinct_counts = [f"count_if({label} > 0) AS {label}_kinds" for label in _CLASSES]
    contexts = suffix_counts.groupBy("context").agg(
        *map(F.expr, totals + distinct_counts)
    )
    frequent_contexts = contexts.filter(
        "coalesce(accepted_total, rejected_total) IS NOT NULL"
    )
    return UrlModel(
        suffix_counts.drop("context"), materialize(frequent_contexts), config.order
    )


def train_url_model(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> UrlModel:
    """Fit both models on the distinct ``url`` and ``accepted`` pairs, dropping rows with nulls.

    Calibration fits two Gaussians with pooled variance and equal class priors to the held-out scores, which puts
    the cutoff midway between their means. If a class has no held-out URLs, or the accepted mean does not exceed
    the rejected mean, the score is left uncalibrated. If a class has no training URLs, the slope is 0, so the
    model predicts 0.5 for every URL.
    """
    is_holdout = F.expr(f"pmod(xxhash64(url), {config.holdout}) = 0 AS held")
    examples = materialize(
        examples.select("url", "accepted", is_holdout).dropna().distinct()
    )
    model = _fit_ngram_counts(examples.filter("NOT held"), config)
    if examples.filter("NOT held").select("accepted").distinct().count() < len(
        _CLASSES
    ):
        return replace(model, slope=0.0)

    holdout = examples.filter("held")
    scored = holdout.selectExpr("xxhash64(url) AS url_hash", "accepted").join(
        model.scores(holdout), "url_hash"
    )
    moments = scored.groupBy("accepted").agg(
        F.expr("round(avg(score), 9)"), F.expr("round(var_pop(score), 9)")
    )
    by_class = sorted(moments.collect())
    if len(by_class) < len(_CLASSES):
        return model
    (_, neg_mean, neg_variance), (_, pos_mean, pos_variance) = by_class
    variance = max((neg_variance + pos_variance) / 2, _MIN_VARIANCE)
    return (
        replace(
            model,
            cutoff=(neg_mean + pos_mean) / 2,
            slope=(pos_mean - neg_mean) / variance,
        )
        if pos_mean > neg_mean
        else model
    )
