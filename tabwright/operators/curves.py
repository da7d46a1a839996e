"""Exact ROC and precision-recall curves and their areas, for any number of groups in one plan.

Rows are first aggregated to class counts per distinct score, so ties add no sorting cost. The
counts are then range-partitioned and sorted (see :mod:`tabwright.operators.ordered`), so no
model's scores have to fit in one task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from tabwright.functions.columns import (
    columns,
    aliased_exprs,
    quoted,
    sql_literal,
    with_sql_columns,
)
from tabwright.functions.exact import EXACT_INTEGER_TYPE
from tabwright.operators.metrics import class_counts, select_outcomes, with_rates
from tabwright.operators.ordered import (
    ALL_RANGES_WINDOW,
    RANGE_WINDOW,
    PRECEDING_RANGES_WINDOW,
    OrderedRows,
    compute_range_boundaries,
)
from tabwright.operators.sweeps import (
    PERCENT_STEPS,
    sweep_from_bins,
    count_thresholds_reached,
)
from tabwright.operators.table import union_with_tag
from tabwright.sources.workspace import materialize

ROC_COLUMNS = ("point", "threshold", "fpr", "tpr")

_RUNNING_SUMS = {"tp": "positives", "fp": "negatives", "depth": "1"}
_IS_HIGHEST_SCORE = "tp + fp = positives + negatives"
_PRECISION = "tp / (tp + fp)"
_FPR = "try_divide(fp, fp_total)"
_TPR = "try_divide(tp, tp_total)"


@dataclass(frozen=True)
class ScoreRanking:
    """Counts of ``positives`` and ``negatives`` per group and distinct ``score``.

    Build it once with :meth:`of` and reuse it for any number of curves and areas. Each one sorts
    the counts again, unless :meth:`sorted_once` has materialized ``points``.
    """

    tallies: DataFrame
    by: tuple[str, ...]
    edges: Sequence[float]
    points: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str] = (),
        score: str = "score",
        label: str = "label",
        stage: bool = False,
    ) -> "ScoreRanking":
        """Rank the rows with a finite score and a non-null label; label 1 is positive.

        Set ``stage`` if ``df`` is expensive to compute, to scan it once and materialize the counts.
        """
        outcomes_df = select_outcomes(df, by, score, label)
        counts_df = outcomes_df.groupBy(*columns(by), "score").agg(*class_counts())
        if stage:
            return cls.of_tallies(materialize(counts_df, "score-tallies"), by)
        return cls(
            counts_df,
            tuple(by),
            compute_range_boundaries(outcomes_df, "score", max_rows=df.count()),
        )

    @classmethod
    def of_tallies(cls, counts_df: DataFrame, by: Sequence[str] = ()) -> "ScoreRanking":
        """Rank a materialized table of ``positives`` and ``negatives`` per group and ``score``."""
        counts_df = counts_df.select(*columns(by), "score", "positives", "negatives")
        return cls(counts_df, tuple(by), compute_range_boundaries(counts_df, "score"))

    def sorted_once(self) -> "ScoreRanking":
        """Return a copy with its running sums materialized, to reuse across several results."""
        return replace(self, points=materialize(self._curve_points(), "ranked-scores"))

    def roc_curve(self, drop_intermediate: bool = True) -> DataFrame:
        """Return ``point``, ``threshold``, ``fpr`` and ``tpr``, numbered by descending threshold.

        Point 0 is the origin, whose threshold is the highest score plus one. ``drop_intermediate``
        omits an interior score whose class counts equal those of the next lower score, since its
        point is collinear with its neighbours.
        """
        if drop_intermediate:
            points_df = with_sql_columns(
                self._curve_points(), {"point": "corner"}
            ).where("point IS NOT NULL")
        else:
            points_df = with_sql_columns(self._running_sums(), {"point": "depth"})
        point = f"struct(point, score AS threshold, {_FPR} AS fpr, {_TPR} AS tpr)"
        zero_rates = f"0 * {_FPR} AS fpr, 0 * {_TPR} AS tpr"
        origin = f"struct(0L AS point, score + 1 AS threshold, {zero_rates})"
        return self._unfold(
            points_df,
            f"if({_IS_HIGHEST_SCORE}, array({origin}, {point}), array({point}))",
        )

    def pr_curve(self) -> DataFrame:
        """Return ``point``, ``threshold``, ``precision`` and ``recall`` for each curve point.

        Points are numbered by ascending threshold. The curve starts at the lowest score with a
        positive label, and ends at precision 1 and recall 0 with a null threshold. Groups without
        positives have no curve.
        """
        points_df = self._curve_points().where("depth <= full_recall_depth")
        points_df = with_sql_columns(points_df, {"point": "full_recall_depth - depth"})
        point = f"struct(point, score AS threshold, {_PRECISION} AS precision, {_TPR} AS recall)"
        endpoint = "struct(point + 1 AS point, double(NULL) AS threshold, 1D AS precision, 0D AS recall)"
        return self._unfold(
            points_df,
            f"if({_IS_HIGHEST_SCORE}, array({point}, {endpoint}), array({point}))",
        )

    def roc_summary(self, threshold: float = 0.5) -> DataFrame:
        """Return one row of metrics per group, using a single sort of the score counts.

        - ``n_rows``, ``n_positive`` and ``n_negative`` are row counts.
        - ``tp``, ``fp``, ``fn``, ``tn``, ``accuracy`` and ``precision`` are evaluated at
          ``threshold``.
        - ``roc_auc`` is the fraction of correctly ranked positive-negative pairs, with ties counted
          as half. It is exactly ``half_wins / half_pairs``.
        """
        aggregates = _build_roc_aggregates(threshold)
        if self.points is not None:
            return self._summary(self.points, aggregates)
        summaries_df = self._ordered().summaries({"tp": "positives"}, **aggregates)
        # Preceding cells always have higher scores, so cross-cell pairs need only the cell totals.
        totals = {name: f"sum({name})" for name in aggregates}
        totals["half_wins"] = (
            f"sum(half_wins + cast(n_negative AS {EXACT_INTEGER_TYPE}) * 2 * tp_before)"
        )
        return self._summary(summaries_df.selectExpr("_group.*", "*"), totals)

    def summary(self, threshold: float = 0.5) -> DataFrame:
        """Return :meth:`roc_summary` plus two precision-recall areas, at the cost of an extra pass.

        ``average_precision`` is the step-wise sum of precision over recall. ``pr_area`` uses the
        trapezoidal rule, starting from precision 1 at recall 0.
        """
        prev_precision = (
            "coalesce(try_divide(tp - positives, tp + fp - positives - negatives), 1)"
        )
        midpoint_precision = f"({_PRECISION} + {prev_precision}) / 2"
        areas = {
            "average_precision": f"try_divide(sum(positives * ({_PRECISION})), sum(positives))",
            "pr_area": f"try_divide(sum(positives * {midpoint_precision}), sum(positives))",
        }
        return self._summary(
            self._running_sums(), _build_roc_aggregates(threshold), **areas
        )

    def sweep(self, thresholds: Sequence[float] = PERCENT_STEPS) -> DataFrame:
        """Compute :func:`tabwright.operators.sweeps.threshold_sweep` from the score counts."""
        bins_df = self.tallies.groupBy(
            *columns(self.by), count_thresholds_reached(thresholds)
        ).agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
        return sweep_from_bins(bins_df, self.by, thresholds)

    def outline(self, n_segments: int = 100) -> DataFrame:
        """Downsample each ROC curve to at most ``2 * n_segments + 3`` exact points for plotting.

        The curve is split into segments of equal width in ``fpr + tpr``, keeping the endpoints of
        each. Every omitted point is within ``0.71 / n_segments`` of the downsampled curve. Only
        groups with both classes are included.
        """
        roc_point = (
            "struct(-score AS depth, fp / fp_total AS fpr, tp / tp_total AS tpr)"
        )
        origin_depth = (
            "if(first.depth - 1 < first.depth, first.depth - 1, double('-inf'))"
        )
        origin = f"struct({origin_depth} AS depth, 0D AS fpr, 0D AS tpr)"
        endpoints_df = (
            self._running_sums()
            .where("tp_total > 0 AND fp_total > 0")
            .groupBy(
                *columns(self.by),
                F.expr(f"floor(({_FPR} + {_TPR}) * {n_segments} / 2)"),
            )
            .agg(
                F.expr(f"min({roc_point}) AS first"),
                F.expr(f"max({roc_point}) AS last"),
                F.expr(f"bool_or({_IS_HIGHEST_SCORE}) AS has_top"),
            )
            .select(
                *columns(self.by),
                F.expr(
                    f"inline(array(if(has_top, {origin}, NULL), first, nullif(last, first)))"
                ),
            )
            .where("depth IS NOT NULL")
        )
        point_index = (
            row_number().over(Window.partitionBy(*columns(self.by)).orderBy("depth"))
            - 1
        )
        return endpoints_df.select(
            *columns(self.by),
            point_index.alias("point"),
            F.expr("0 - depth AS threshold"),
            "fpr",
            "tpr",
        )

    def _ordered(self) -> OrderedRows:
        return OrderedRows.of(
            self.tallies, "score", self.by, descending=True, edges=self.edges
        )

    def _running_sums(self) -> DataFrame:
        """Return the counts with cumulative ``tp`` and ``fp``, their totals and 1-based ``depth``."""
        return (
            self._ordered().running_sums(_RUNNING_SUMS)
            if self.points is None
            else self.points
        )

    def _curve_points(self) -> DataFrame:
        """Return :meth:`_running_sums` plus the columns used to index the points of both curves.

        ``full_recall_depth`` is the depth of the lowest score with a positive label. ``corner`` is
        a 1-based index over the highest score and the ROC corner points, and is null elsewhere.
        Whether a cell's last score is a corner depends on the next cell, so it is resolved from the
        cell summaries.
        """
        if self.points is not None:
            return self.points
        step = "struct(positives, negatives)"
        ordered = self._ordered()
        ordered = ordered.with_columns(
            {"bends": f"{step} != lead({step}) OVER ({ordered.inside})"}
        )
        measures = {**_RUNNING_SUMS, "inner_bends": "int(bends IS TRUE)"}
        summaries_df = ordered.summaries(
            measures,
            first_step=f"max_by({step}, score)",
            first_bends="max_by(bends, score)",
            last_step=f"min_by({step}, score)",
            last_positive="max(if(positives > 0, depth, NULL))",
        )
        boundary_exprs = {
            "last_bends": f"NOT last_step <=> lead(first_step) OVER ({RANGE_WINDOW})"
        }
        cross_cell_exprs = {
            "edge_bends": f"count_if(last_bends) OVER ({PRECEDING_RANGES_WINDOW})",
            "top_bends": f"first(coalesce(first_bends, last_bends)) OVER ({ALL_RANGES_WINDOW})",
            "full_recall_depth": f"max(depth_before + last_positive) OVER ({ALL_RANGES_WINDOW})",
        }
        preceding_corners = (
            "inner_bends - int(bends IS TRUE) + edge_bends + int(NOT top_bends)"
        )
        points_df = ordered.running_sums(
            measures, with_sql_columns(summaries_df, boundary_exprs, cross_cell_exprs)
        )
        corner_index = f"if({_IS_HIGHEST_SCORE}, 1, if(coalesce(bends, last_bends), 1 + {preceding_corners}, NULL))"
        return points_df.selectExpr(
            *map(quoted, self.tallies.columns),
            *_RUNNING_SUMS,
            "tp_total",
            "fp_total",
            "full_recall_depth",
            f"{corner_index} AS corner",
        )

    def _summary(
        self, parts: DataFrame, counts: Mapping[str, str], **areas: str
    ) -> DataFrame:
        """Aggregate by group and derive rates from ``counts`` (see :func:`_build_roc_aggregates`)."""
        aggregates = {
            name: f"coalesce({expr}, 0)" for name, expr in counts.items()
        } | areas
        half_pairs = f"2 * cast(n_positive AS {EXACT_INTEGER_TYPE}) * n_negative"
        derived_exprs = {
            "n_rows": "n_positive + n_negative",
            "fn": "n_positive - tp",
            "tn": "n_negative - fp",
            "half_pairs": half_pairs,
            "roc_auc": f"try_divide(double(half_wins), double({half_pairs}))",
        }
        totals_df = parts.groupBy(*columns(self.by)).agg(*aliased_exprs(aggregates))
        return with_rates(
            with_sql_columns(totals_df, derived_exprs), "accuracy", "precision"
        )

    def _unfold(self, df: DataFrame, points_expr: str) -> DataFrame:
        """Explode the struct array ``points_expr`` into rows, adding endpoints in the same pass."""
        return df.selectExpr(*map(quoted, self.by), f"inline({points_expr})")


def overlay_roc(
    exact_df: DataFrame, sweep_df: DataFrame, n_steps: int = len(PERCENT_STEPS)
) -> DataFrame:
    """Union an exact ROC curve with an ungrouped threshold sweep, tagged by ``series``."""
    curves = {
        "exact": exact_df,
        "sweep": with_sql_columns(sweep_df, {"point": f"bigint({n_steps} - step)"}),
    }
    return union_with_tag(
        {name: curve.select(*ROC_COLUMNS) for name, curve in curves.items()}, "series"
    )


def _build_roc_aggregates(threshold: float) -> dict[str, str]:
    """Build the ROC aggregate expressions for score counts that include the running sum ``tp``."""
    predicted_positive = f"score >= {sql_literal(threshold)}"
    return {
        "n_positive": "sum(positives)",
        "n_negative": "sum(negatives)",
        "tp": f"sum(if({predicted_positive}, positives, 0))",
        "fp": f"sum(if({predicted_positive}, negatives, 0))",
        "half_wins": f"sum(cast(negatives AS {EXACT_INTEGER_TYPE}) * (2 * tp - positives))",
    }
