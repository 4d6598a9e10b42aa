"""Quality filters calibrated to bound the false rejection rate, using only SQL expressions.

Suppose each rule rejects values above its m-th highest among n good holdout documents, and M is the
sum of m over all rules. The probability that the combined rules reject more than a fraction ``alpha``
of all good documents is then at most P(Binomial(n, alpha) < M). See Tukey (1947), "Non-parametric
estimation II: statistically equivalent blocks and tolerance regions". Each stratum uses the
largest M that keeps this probability within the Bonferroni-corrected significance level.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    floor,
    lead,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from meterhouse.llm.distributions import build_binomial_cdf
from meterhouse.llm.frames import broadcast_if_small, spread
from meterhouse.llm.text_counts import text_counts
from meterhouse.sources.storage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Cutoffs are quantized to this many levels, so a stratum of any size reduces to a small histogram.
_NUM_LEVELS = 1000


@dataclass(frozen=True)
class Rule:
    """Rejects a text if ``part / whole``, a ratio between 0 and 1, exceeds the rule's cutoff.

    ``part`` and ``whole`` are SQL expressions over the columns of :func:`text_counts`.
    """

    name: str
    part: str
    whole: str

    def level(self) -> Column:
        """Return the ratio quantized to an integer level, rounding up."""
        scaled_ratio = try_divide(expr(self.part) * _NUM_LEVELS, expr(self.whole))
        return coalesce(ceil(scaled_ratio), lit(0))


# Ordered by priority: earlier rules take precedence when there are too few labels to calibrate all.
RULES = (
    Rule("symbols", "n_symbols", "word_chars"),
    Rule("capitals", "n_capitals", "word_chars"),
    Rule("digits", "n_digits", "word_chars"),
    Rule("duplicate_lines", "n_dup_lines", "n_lines"),
    Rule("repeated_words", "n_repeat_words", "n_words"),
    Rule("short_words", "n_words", "word_chars"),
    Rule("long_words", "word_chars - n_words", "word_chars"),
)


@dataclass(frozen=True)
class RiskLimit:
    """Bounds the false rejection rate of all strata at ``false_rejection``, with ``confidence``.

    The rate is measured over good documents that pass the fixed rules. Within this bound, each
    cutoff minimises holdout error, where rejecting a good document costs ``rejection_cost`` times as
    much as keeping a bad one. Strata with too few good labels for a guarantee get no cutoffs. With
    ``pool_small`` they share cutoffs instead, and the guarantee applies to the pool as a whole.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    rejection_cost: float = 5.0
    pool_small: bool = True

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("false_rejection and confidence must lie between 0 and 1")


def assess_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    limit: RiskLimit = RiskLimit(),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Evaluate every row of ``documents`` against the fixed and calibrated rules.

    Returns the columns of :func:`measure`, plus ``failed_rules`` (the calibrated rules that the
    text fails) and ``kept`` (true if it passes all fixed and calibrated rules). Null and empty texts
    fail the fixed rules. Null is a separate stratum, and strata without labels use only the fixed
    rules. Duplicate rows and null ids are evaluated like any other row. Other columns are ignored.
    """
    metrics = materialize(measure(documents, stratum), "text-counts")
    cutoffs = calibrate_cutoffs(metrics, labels, limit, rules)
    cutoff_level = F.round(col("cutoff") * _NUM_LEVELS)
    cutoffs_by_stratum = cutoffs.groupBy(col("stratum").alias("calibrated")).agg(
        map_from_entries(collect_list(struct("rule", cutoff_level))).alias("levels")
    )
    failed_rules = [
        when(rule.level() > col("levels")[rule.name], rule.name) for rule in rules
    ]
    join_condition = col("stratum").eqNullSafe(col("calibrated"))
    return (
        metrics.join(materialize(cutoffs_by_stratum, "cutoffs"), join_condition, "left")
        .select(
            *metrics.columns, array_compact(array(*failed_rules)).alias("failed_rules")
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def drop_rejected(documents: DataFrame, assessments: DataFrame) -> DataFrame:
    """Filter out the rows of ``documents`` that :func:`assess_quality` rejected."""
    rejected = materialize(
        assessments.filter("not kept").select("doc_id", "text_hash"), "rejected"
    )
    join_condition = documents["doc_id"].eqNullSafe(rejected["doc_id"]) & (
        xxhash64(documents["text"]) == rejected["text_hash"]
    )
    return documents.join(broadcast_if_small(rejected), join_condition, "anti")


def measure(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, ``text_hash``, text counts and ``base_failed`` for each row.

    A text fails the fixed rules if it has fewer than 50 words, or if more than half of its words
    are in repeated windows.
    """
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    texts = spread(documents).select(
        "doc_id",
        col(stratum).alias("stratum"),
        xxhash64("text").alias("text_hash"),
        "text",
    )
    return text_counts(texts).withColumn(
        "base_failed", (n_words < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    limit: RiskLimit = RiskLimit(),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return cutoffs that satisfy ``limit``, as ``stratum``, ``rule``, ``cutoff`` and a ``pooled`` flag.

    ``labels`` contains ``doc_id`` and ``quality`` (1 good, 0 bad) for a random holdout set, which is
    used in full. Null labels are ignored, and a document with conflicting labels counts as good. A
    rule is omitted if it cannot meet the guarantee or does not reduce the weighted holdout error.
    """
    histogram = materialize(_build_histogram(metrics, labels, rules), "holdout")
    strata = (
        histogram.filter("priority = 0")
        .groupBy("stratum")
        .agg(F.sum("good").alias("n"))
    )
    significance_level = (1 - limit.confidence) / max(strata.count(), 1)
    min_good_labels = math.log(significance_level) / math.log1p(-limit.false_rejection)
    is_pooled = lit(limit.pool_small) & (col("n") < min_good_labels)
    pool_key = struct(
        is_pooled.alias("pooled"), when(~is_pooled, col("stratum")).alias("stratum")
    )
    strata = strata.filter("n > 0").select(
        col("stratum").alias("member"), "n", pool_key.alias("pool")
    )
    strata = materialize(strata, "strata")

    pool_sizes = strata.groupBy("pool").agg(F.sum("n").alias("n"))
    rejection_budgets = (
        build_binomial_cdf(pool_sizes, ["pool"], col("n"), limit.false_rejection)
        .filter(col("cdf") <= significance_level)
        .groupBy("pool")
        .agg((F.max("k") + 1).alias("allowance"))
    )
    counts = (
        histogram.join(strata, col("stratum").eqNullSafe(col("member")))
        .groupBy("pool", "priority", "level")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )
    rule_names = array(*(lit(rule.name) for rule in rules))
    return (
        _select_best_cutoffs(
            counts.join(rejection_budgets, "pool"), len(rules), limit.rejection_cost
        )
        .join(strata, "pool")
        .select(
            col("member").alias("stratum"),
            rule_names[col("priority")].alias("rule"),
            (col("level") / _NUM_LEVELS).alias("cutoff"),
            "pool.pooled",
        )
    )


def _build_histogram(
    metrics: DataFrame, labels: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Count good and bad holdout documents by stratum, rule and level. Duplicate rows count once."""
    doc_labels = labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("is_good"))
    levels = array(*(rule.level() for rule in rules))
    return (
        metrics.filter("not base_failed")
        .select("doc_id", "stratum", levels.alias("levels"))
        .join(doc_labels.filter("is_good is not null"), "doc_id")
        .distinct()
        .select("stratum", "is_good", posexplode("levels").alias("priority", "level"))
        .groupBy("stratum", "priority", "level")
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
    )


def _select_best_cutoffs(
    counts: DataFrame, n_rules: int, rejection_cost: float
) -> DataFrame:
    """Split each pool's rejection budget across the rules and select each rule's best cutoff within it.

    Raising a cutoff that meets the guarantee can only reduce rejections, so choosing among the
    higher cutoffs preserves the guarantee.
    """
    ascending_window = Window.partitionBy("pool", "priority").orderBy("level")
    higher_levels = Window.partitionBy("pool", "priority").orderBy(desc("level"))
    higher_levels = higher_levels.rowsBetween(Window.unboundedPreceding, -1)
    rule_budget = floor((col("allowance") + n_rules - 1 - col("priority")) / n_rules)
    midpoint = floor((col("level") + lead("level").over(ascending_window)) / 2)
    return (
        counts.withColumn("lost", F.sum("good").over(higher_levels))
        .withColumn(
            "gain", F.sum("bad").over(higher_levels) - rejection_cost * col("lost")
        )
        .withColumn("level", midpoint)
        .filter((col("lost") < rule_budget) & (col("gain") > 0))
        .groupBy("pool", "priority")
        .agg(F.max(struct("gain", "level"))["level"].alias("level"))
    )
