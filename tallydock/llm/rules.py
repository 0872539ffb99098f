"""Quality rules with a provably bounded false rejection rate, using only built-in functions.

Candidate cutoffs follow a fixed schedule in which each step slightly tightens every rule. The
schedule is independent of the labels, so all labelled documents serve as a holdout set. For each
stratum and step, an exact binomial test checks whether the combined rules reject more than the
allowed fraction of good documents. Rejections increase monotonically with the step, so the steps
form a fixed sequence of tests, with a Bonferroni correction across strata (Angelopoulos et al.,
"Learn then test", 2021).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.functions.names import column, temp_column_name
from tallydock.functions.once import let
from tallydock.llm.documents import WORD_PATTERN, text_or_empty, with_struct_fields
from tallydock.operators.joins import broadcast_if_small
from tallydock.storage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STEPS = 40


@dataclass(frozen=True)
class Rule:
    """Rejects a document if `count / per` violates a cutoff between `loose` and `strict`."""

    name: str
    count: str
    per: str
    loose: float
    strict: float

    def cutoff(self, step: Column) -> Column:
        """Return the linearly interpolated cutoff for a `step` from 0 to `STEPS`."""
        return self.loose + (self.strict - self.loose) * step / STEPS

    def rejects(self, step: Column) -> Column:
        """Return whether the document fails at `step`, or null if the step or ratio is null."""
        ratio = F.try_divide(self.count, self.per)
        cutoff = self.cutoff(step)
        return ratio > cutoff if self.loose > self.strict else ratio < cutoff


RULES = (
    Rule("symbols", "n_symbols", "n_words", 2.0, 0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.5, 0.2),
    Rule("capitals", "n_capitals", "word_chars", 0.8, 0.2),
    Rule("long_words", "word_chars", "n_words", 30.0, 10.0),
    Rule("short_words", "word_chars", "n_words", 1.5, 3.0),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the rules, computed over the full `text`, and a `base_failed` flag.

    `n_words` and `word_chars` count words and their code points, `n_symbols` the characters
    `#*$%&|<>`, `n_capitals` uppercase letters, `n_lines` lines containing a word, and `n_dup_lines`
    those that duplicate an earlier line. `n_repeat_words` counts words covered by repeated
    trigrams. `base_failed` flags text that is too short or mostly repetition, regardless of the
    cutoffs.

    Null or empty text gets zero for every metric and fails. The cost is O(n log n) for n words.
    Rows are processed independently, so ids, duplicate rows and other columns do not affect the
    result. Empty input produces empty output.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(parts: Column) -> Column:
        metrics = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(F.array_join(parts.words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(parts.lines),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": _repeated_words(parts.words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    parts = F.struct(words.alias("words"), lines.alias("lines"))
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return with_struct_fields(docs, let(parts, build_metrics)).withColumn(
        "base_failed", failed
    )


def calibrate(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum_col: str,
    max_false_rejection: float = 0.05,
    alpha: float = 0.05,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Select a cutoff step for each value of `stratum_col`, including null.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). With probability `1 - alpha`,
    simultaneously across all strata, the cutoffs reject at most `max_false_rejection` of the good
    documents that pass the base rules. Among the steps with this guarantee, the one with the fewest
    misclassifications is selected, breaking ties by the loosest step. Strata with too few labels
    for any step are omitted.

    Returns `stratum`, `step`, `cutoffs`, `n_good`, `good_rejected`, `bad_rejected` and `p_value`.
    Other input columns, null ids and null labels are ignored. Each id counts once per stratum: as
    good if any of its labels is good, and as rejected if any of its rows is rejected.
    """
    if not (0 < max_false_rejection < 1 and 0 < alpha < 0.5):
        raise ValueError(
            "the share must lie between 0 and 1, and the error between 0 and 0.5"
        )
    steps = F.sequence(F.lit(0), F.lit(STEPS))
    failing_steps = F.filter(steps, lambda step: F.size(_failed_rules(rules, step)) > 0)
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("is_good")
    )
    # At most STEPS + 2 rows per stratum, regardless of its document count.
    counts = materialize(
        metrics_df.filter(~F.col("base_failed"))
        .select(
            "doc_id",
            column(stratum_col).alias("stratum"),
            F.array_min(failing_steps).alias("first"),
        )
        .groupBy("doc_id", "stratum")
        .agg(F.min("first").alias("first"))
        .join(doc_labels, "doc_id")
        .groupBy("stratum", "first")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
    )
    corrected_alpha = alpha / max(counts.select("stratum").distinct().count(), 1)

    def sum_rejected(count_col: str) -> Column:
        return F.sum(
            F.when(F.col("first") <= F.col("step"), F.col(count_col)).otherwise(0)
        )

    p_value = binomial_p_value(
        F.col("good_rejected"), F.col("n_good"), max_false_rejection
    )
    valid_steps = (
        counts.withColumn("step", F.explode(steps))
        .groupBy("stratum", "step")
        .agg(
            F.sum("good").alias("n_good"),
            sum_rejected("good").alias("good_rejected"),
            sum_rejected("bad").alias("bad_rejected"),
        )
        .withColumn("p_value", p_value)
        .filter(F.col("p_value") <= corrected_alpha)
    )
    net_errors = F.col("good_rejected") - F.col("bad_rejected")
    rank = F.row_number().over(
        Window.partitionBy("stratum").orderBy(net_errors, "step")
    )
    cutoffs = F.struct(*(rule.cutoff(F.col("step")).alias(rule.name) for rule in rules))
    best_steps = valid_steps.withColumn("place", rank).filter("place = 1").drop("place")
    return materialize(best_steps.withColumn("cutoffs", cutoffs))


def apply_cutoffs(
    metrics_df: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add `failed_rules` and a `kept` flag for rows that pass both the calibrated and base rules.

    All rows and other columns are preserved. A ratio equal to its cutoff passes. Strata without
    cutoffs, such as those with no labels, are evaluated against the base rules only.
    """
    join_key = temp_column_name(metrics_df, "stratum")
    step_col = temp_column_name(metrics_df, "step")
    steps_df = broadcast_if_small(
        cutoffs.select("stratum", "step").toDF(join_key, step_col)
    )
    return (
        metrics_df.join(
            steps_df, column(stratum_col).eqNullSafe(F.col(join_key)), "left"
        )
        .withColumn("failed_rules", _failed_rules(rules, F.col(step_col)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop(join_key, step_col)
    )


def binomial_p_value(successes: Column, trials: Column, rate: float) -> Column:
    """Return the exact binomial P(X <= `successes`), or 1 if `successes` is at least the mean.

    Terms more than 20 standard deviations below `successes` are negligible in double precision.
    """
    failures = trials - successes
    log_binom_coeff = (
        _log_factorial(trials) - _log_factorial(successes) - _log_factorial(failures)
    )
    last_term = F.exp(
        log_binom_coeff
        + successes * F.log(F.lit(rate))
        + failures * F.log1p(F.lit(-rate))
    )
    indices = F.sequence(
        F.greatest(successes - F.ceil(10 * F.sqrt(trials)), F.lit(0)), successes
    )
    odds = (1 - rate) / rate
    scaled_sum = F.aggregate(
        indices, F.lit(0.0), lambda acc, k: 1 + acc * k * odds / (trials - k + 1)
    )
    return F.when(successes < rate * trials, last_term * scaled_sum).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    stirling = x * F.log(x) - x + F.log(2 * F.pi() * x) / 2 + series
    return F.when(n <= 20, F.log(F.factorial(n))).otherwise(stirling)


def _failed_rules(rules: Sequence[Rule], step: Column) -> Column:
    names = F.array(*(F.when(rule.rejects(step), rule.name) for rule in rules))
    return F.filter(names, lambda name: name.isNotNull())


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent.

    Trigrams are first sorted as packed integers, with a hash in the high bits and the position in
    the low bits. Only those that share a hash are sorted again by their text.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def decode_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("text"), pos.alias("at")
        )

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    packed_keys = F.transform(
        starts, lambda pos: F.shiftleft(F.xxhash64(*trigram_at(pos)), 32) + pos
    )
    candidates = _filter_to_duplicate_keys(
        packed_keys, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _filter_to_duplicate_keys(
        F.transform(candidates, decode_trigram), lambda ngram: ngram.text
    )
    covered = F.flatten(
        F.transform(
            duplicates, lambda ngram: F.array(ngram.at, ngram.at + 1, ngram.at + 2)
        )
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(covered))).otherwise(0)


def _filter_to_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values with a duplicate key. Sorting the values must also sort their keys."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            prev_key = key(F.get(sorted_values, i - 1))
            next_key = key(F.get(sorted_values, i + 1))
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), keep_duplicates)
