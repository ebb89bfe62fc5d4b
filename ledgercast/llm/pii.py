"""Detect and redact PII using gradient-boosted trees over candidate spans.

Generators produce overlapping candidate spans (:mod:`.pii_candidates`). Those that pass strict validation are always
accepted. An MLlib model classifies the rest, and its trees are compiled into one SQL expression, so a corpus is
processed in a single pass of built-in functions, without a shuffle.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.llm.arrays import let, exclusive_scan, make_struct
from ledgercast.llm.frames import materialize, text_or_empty
from ledgercast.llm.pii_candidates import describe, generate_candidates, with_slicer

# Either a leaf value or a (feature, threshold, left, right) split. Values at or below the threshold go left.
Tree = float | tuple[int, float, "Tree", "Tree"]


@dataclass(frozen=True)
class Detector:
    """Accepts a candidate if the summed output of ``trees`` reaches the threshold for its kind.

    For kinds without a threshold, only ``certain`` candidates are accepted.
    """

    trees: tuple[Tree, ...]
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        n_trees: int = 16,
        max_depth: int = 5,
        max_rows: int = 100_000,
        false_positive_cost: float = 2.0,
    ) -> "Detector":
        """Train on rows of ``text`` and ground-truth ``spans``, each with ``kind``, ``start`` and ``end``.

        The trees are fitted on at most ``max_rows`` candidates from two thirds of the texts. All candidates from the
        held-out third are used to choose the minimum-cost threshold for each kind, where a false positive costs
        ``false_positive_cost`` times as much as a false negative.
        """
        text = F.col("text")
        candidate = F.col("candidate")
        candidates = materialize(
            annotated.select(text_or_empty().alias("text"), "spans"), "pii-annotated"
        )
        candidates = candidates.withColumn(
            "candidate", F.explode(describe(text, generate_candidates(text)))
        ).filter(~candidate.certain)
        is_pii = F.exists(
            "spans",
            lambda s: (s.kind == candidate.kind)
            & (s.start <= candidate.start)
            & (candidate.end <= s.end),
        )
        label = is_pii.eqNullSafe(True).cast("int").alias("label")
        examples = candidates.select(
            "candidate.kind", "candidate.features", F.xxhash64(text).alias("lot"), label
        )
        examples = materialize(examples, "pii-examples")

        is_held_out = F.pmod("lot", F.lit(3)) == 0
        training = (
            examples.filter(~is_held_out).orderBy("lot", "features").limit(max_rows)
        )
        if training.isEmpty():
            return cls((), {})
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.5,
            minInstancesPerNode=5,
            seed=0,
        )
        model = classifier.fit(
            training.withColumn("features", array_to_vector("features"))
        )
        debug_lines = [
            iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees
        ]
        trees = tuple(map(_parse_tree, debug_lines, model.treeWeights))
        held_out = examples.filter(is_held_out).withColumn(
            "margin", let(F.col("features"), cls(trees, {}).margin)
        )
        return cls(trees, _calibrate_thresholds(held_out, false_positive_cost))

    def margin(self, features: Column) -> Column:
        """Sum the tree outputs. Passing the trees as a SQL string takes one JVM call instead of several per node."""

        def tree_to_sql(tree: Tree) -> str:
            if isinstance(tree, float):
                return f"{tree}D"
            feature, threshold, left, right = tree
            return f"if(features[{feature}] <= {threshold}D, {tree_to_sql(left)}, {tree_to_sql(right)})"

        sum_sql = " + ".join(["0D", *map(tree_to_sql, self.trees)])
        return F.call_function(
            "transform", F.array(features), F.expr(f"features -> {sum_sql}")
        )[0]

    def spans(self, text: Column) -> Column:
        """Return the PII spans in a text as ``kind``, ``start``, ``end`` and ``certain``, sorted by ``start``.

        All ``certain`` spans are kept, even if they overlap. Other spans are dropped if contained in an accepted span.
        """

        def is_accepted(candidate: Column) -> Column:
            threshold = F.lit(float("inf"))
            for kind, value in self.thresholds.items():
                threshold = F.when(candidate.kind == kind, value).otherwise(threshold)
            return candidate.certain | (self.margin(candidate.features) >= threshold)

        def with_sort_key(candidate: Column) -> Column:
            span = make_struct(
                kind=candidate.kind,
                start=candidate.start,
                end=candidate.end,
                certain=candidate.certain,
            )
            return make_struct(
                start=candidate.start,
                longest=-candidate.end,
                surest=~candidate.certain,
                span=span,
            )

        def drop_nested_spans(spans: Column) -> Column:
            retained = F.zip_with(
                spans,
                _max_preceding_ends(spans),
                lambda span, max_end: F.when(span.certain | (span.end > max_end), span),
            )
            return F.array_compact(retained)

        def select_spans(candidates: Column) -> Column:
            accepted = F.sort_array(
                F.transform(
                    F.filter(describe(text, candidates), is_accepted), with_sort_key
                )
            )
            return F.when(
                F.size(candidates) > 0, let(accepted.span, drop_nested_spans)
            ).otherwise(F.array())

        return let(generate_candidates(text), select_spans)


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add ``spans`` (see :meth:`Detector.spans`), which is empty for null or empty texts. Rows are processed independently."""
    return docs.withColumn("spans", F.explode(F.array(detector.spans(text_or_empty()))))


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``<EMAIL>``. Texts without PII, including nulls, are unchanged.

    Overlapping spans are merged and take the placeholder of the first span.
    """

    def replace_spans(
        spans: Column, slice_text: Callable[[Column, Column], Column]
    ) -> Column:
        def render_segment(span: Column, max_end: Column) -> Column:
            return F.when(
                span.start >= max_end,
                F.concat(
                    slice_text(max_end, span.start), F.printf(F.lit("<%S>"), span.kind)
                ),
            )

        suffix = slice_text(F.array_max(spans.end), F.length("text"))
        return F.concat(
            F.array_join(
                F.zip_with(spans, _max_preceding_ends(spans), render_segment), ""
            ),
            suffix,
        )

    def redact_text(spans: Column) -> Column:
        text = F.col("text")
        return F.when(
            F.size(spans) > 0,
            with_slicer(text, lambda slice_text: replace_spans(spans, slice_text)),
        ).otherwise(text)

    return docs.withColumn("text", let(detector.spans(text_or_empty()), redact_text))


def _max_preceding_ends(spans: Column) -> Column:
    """For each span, return the maximum end offset of the spans before it."""
    return exclusive_scan(spans.end, F.greatest)


def _parse_tree(lines: Iterator[str], weight: float) -> Tree:
    """Parse a tree from its ``toDebugString`` lines, since PySpark does not otherwise expose its nodes."""
    line = next(lines)
    if leaf := re.search(r"Predict: (\S+)", line):
        return weight * float(leaf[1])
    feature, threshold = re.search(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _parse_tree(lines, weight)
    _ = next(lines)
    right = _parse_tree(lines, weight)
    return int(feature), float(threshold), left, right


def _calibrate_thresholds(
    scored: DataFrame, false_positive_cost: float
) -> dict[str, float]:
    """Return the minimum-cost threshold per kind, midway between the lowest accepted margin and the next one below."""
    gain = F.sum(F.when(F.col("label") == 1, 1).otherwise(-false_positive_cost)).alias(
        "gain"
    )
    margin_window = Window.partitionBy("kind").orderBy(F.desc("margin"))
    next_margin = F.coalesce(F.lead("margin").over(margin_window), "margin")
    curve = scored.groupBy("kind", "margin").agg(gain)
    curve = curve.select(
        "kind",
        F.sum("gain").over(margin_window).alias("gain"),
        ((F.col("margin") + next_margin) / 2).alias("cut"),
    )
    return dict(
        curve.filter("gain > 0")
        .groupBy("kind")
        .agg(F.max(F.struct("gain", "cut")).cut)
        .collect()
    )
