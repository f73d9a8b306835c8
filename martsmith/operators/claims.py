"""Enforce cross-record constraints, such as uniqueness and foreign keys, on a change feed.

Constraints are expressed in terms of resources, which are plain strings. A record holds resources, and a
change may require others to be held or free at its position in the feed.

Whether a change is rejected depends on which earlier changes were rejected, across all records. Instead of
replaying the feed in one task, this module iterates to a fixed point: each pass assumes the previous pass's
rejections and re-evaluates all changes in parallel. A change depends only on earlier ones, so each pass
corrects at least the earliest wrong decision, and a pass that flips none matches a sequential replay exactly.
The number of passes is the length of the longest chain of decisions that flip one another. After the first,
a pass shuffles only the changes affected by the flipped decisions and the changes they depend on.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.change_feed import with_outcomes
from martsmith.operators.joins import lookup
from martsmith.operators.scans import History, find_hot_key_split_points
from martsmith.sources.folders import materialize, materialize_measuring

log = logging.getLogger(__name__)

_CONSTRAINT_TYPE = "struct<claims array<string>, needs array<struct<resource string, held boolean>>, refusal string>"


@dataclass(frozen=True)
class Constraint:
    """A constraint on the changes that match the SQL condition ``when``. Resources are SQL expressions.

    A matching change gets the outcome ``refusal`` unless other records hold all of ``needs_held`` and none of
    ``needs_free``. Once it is applied, its record holds exactly ``claims``.
    """

    when: str
    claims: Sequence[str] = ()
    needs_held: Sequence[str] = ()
    needs_free: Sequence[str] = ()
    refusal: str = ""

    def as_case(self) -> str:
        """Return the SQL ``CASE`` branch that attaches this constraint to matching changes."""
        requirements = [f"struct({resource}, true)" for resource in self.needs_held]
        requirements += [f"struct({resource}, false)" for resource in self.needs_free]
        struct_expr = f"struct(array({', '.join(self.claims)}), array({', '.join(requirements)}), '{self.refusal}')"
        return f"WHEN {self.when} THEN CAST({struct_expr} AS {_CONSTRAINT_TYPE})"


def enforce_constraints(
    changes: DataFrame,
    key: Sequence[str],
    constraints: Sequence[Constraint],
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """Validate a deduplicated feed (see ``change_feed``), recording each rejection reason in ``flaw``.

    Each change uses the first constraint it matches. Every insert and delete must match one; a patch
    that matches none leaves its record's claims unchanged.
    """
    case_expr = f"CASE {' '.join(constraint.as_case() for constraint in constraints)} END AS terms"
    annotated = materialize(changes.selectExpr("*", case_expr))
    candidates = annotated.filter("flaw IS NULL AND terms IS NOT NULL").select(
        *key, "seq", "op", "terms.claims", "terms.needs"
    )
    partition_keys = (
        f"concat(array(to_json(struct({', '.join(key)}))), claims, needs.resource)"
    )
    splits = find_hot_key_split_points(
        candidates.selectExpr("seq", f"explode({partition_keys}) AS name"),
        ["name"],
        "seq",
        max_rows_per_key,
    )

    pass_input = candidates.selectExpr("*", "string(NULL) AS flaw")
    affected = None
    rejected = None
    for pass_no in count(1):
        decisions = _verdicts(
            pass_input,
            History(key, "seq", splits),
            History(["resource"], "seq", splits),
        )
        if affected is not None:
            decisions = decisions.join(affected, "seq", "left_semi").union(
                rejected.join(affected, "seq", "left_anti")
            )
        decisions, [flipped_count] = materialize_measuring(
            decisions, "count_if(overturned)"
        )
        log.info("Pass %d overturned %d verdicts", pass_no, flipped_count)
        rejected = decisions.filter("refused").withColumn("overturned", F.lit(False))
        if not flipped_count:
            rejection_reason = F.expr("if(refused, terms.refusal, flaw)")
            return (
                annotated.join(rejected, "seq", "left")
                .withColumn("flaw", rejection_reason)
                .select(*changes.columns)
            )
        affected, dependencies = _find_affected_changes(
            candidates, key, materialize(decisions.filter("overturned"))
        )
        assumed_rejections = rejected.join(dependencies, "seq", "left_semi").selectExpr(
            "seq", "'refused' AS flaw"
        )
        pass_input = dependencies.join(assumed_rejections, "seq", "left")


def _find_affected_changes(
    candidates: DataFrame, key: Sequence[str], flipped: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``seq`` of the changes that need re-evaluation, and all changes required to evaluate them.

    Each step materializes its small result, so that Spark can broadcast it and the next step is only a scan.
    """

    def semi_join(df: DataFrame, other: DataFrame, *on: str) -> DataFrame:
        return lookup(df, other.select(*on).distinct(), on, "left_semi")

    def explode_resources(resources: str, df: DataFrame) -> DataFrame:
        return df.withColumn("resource", F.explode(resources))

    def add_related(resources: str, changes: DataFrame, match_col: str) -> DataFrame:
        related = semi_join(
            explode_resources(resources, candidates),
            explode_resources(match_col, changes),
            "resource",
        )
        return materialize(changes.union(related.drop("resource")))

    same_key_changes = materialize(
        semi_join(candidates, materialize(semi_join(candidates, flipped, "seq")), *key)
    )
    affected = add_related("needs.resource", same_key_changes, "claims")
    return affected.select("seq"), materialize(
        semi_join(candidates, add_related("claims", affected, "needs.resource"), *key)
    )


def _verdicts(changes: DataFrame, records: History, resources: History) -> DataFrame:
    """Return ``seq``, ``refused`` and ``overturned`` for changes that are now rejected or were assumed to be."""
    replayed = with_outcomes(changes, records)
    replayed = records.last_before(
        replayed, "if(outcome = 'applied', claims, NULL)", "held_before"
    )

    def build_deltas(resources_col: str, delta: int) -> str:
        applied_resources = (
            f"if(outcome = 'applied', coalesce({resources_col}, array()), array())"
        )
        return f"transform({applied_resources}, name -> struct(name AS resource, {delta} AS holders, boolean(NULL) AS held))"

    checks = "transform(needs, need -> struct(need.resource AS resource, 0 AS holders, need.held AS held))"
    events = replayed.selectExpr(
        "seq",
        "outcome",
        "held_before",
        f"inline(concat({build_deltas('claims', 1)}, {build_deltas('held_before', -1)}, {checks}))",
    ).selectExpr(
        "* EXCEPT (held_before)",
        "if(array_contains(held_before, resource), 1, 0) AS own",
    )
    return (
        resources.total_before(events, "holders", "all_holders")
        .selectExpr(
            "seq", "outcome", "(coalesce(all_holders, 0) > own) != held AS unmet"
        )
        .filter("unmet OR outcome = 'refused'")
        .groupBy("seq", "outcome")
        .agg(F.expr("any(unmet) AS refused"))
        .selectExpr(
            "seq",
            "refused",
            "outcome = if(refused, 'applied', 'refused') AS overturned",
        )
    )
