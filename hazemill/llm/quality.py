"""Quality rules for documents, and verdicts on whole hosts from how often their documents break them.

A host's failure rate is shrunk towards a beta prior that is fitted to all hosts, so a few bad
documents do not condemn a small host. Only built-in functions run, and no text is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.functions.text import ColumnOrName, as_column
from hazemill.llm.spans import WORD_PATTERN, let, extract_matches
from hazemill.llm.tables import join_lookup, store, sanitise_text, drop_matching_rows

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# The prior weighs between so many documents: hosts may differ wholly, or no more than chance explains.
MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 2.0, 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """What a document must keep to, and the shrunk failure rate above which its host is rejected."""

    min_words: int = 10
    repeated_words_percent: int = 20
    symbols_per_100_words: int = 25
    duplicate_lines_percent: int = 50
    host_failure_rate: float = 0.5


def _count_repeated_words(words: Column) -> Column:
    """The number of words in windows that occur twice or more."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def repeated_starts(ordered: Column) -> Column:
        def equals_neighbour(item: Column, i: Column) -> Column:
            return (item["words"] == F.get(ordered, i - 1)["words"]) | (
                item["words"] == F.get(ordered, i + 1)["words"]
            )

        return F.sort_array(F.filter(ordered, equals_neighbour)["start"])

    def covered(repeats: Column) -> Column:
        fresh = F.transform(
            repeats,
            lambda start, i: F.least(
                start - F.get(repeats, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(fresh, F.lit(0), lambda total, count: total + count)

    # Distinct hashes prove distinct windows, which spares most documents the sort.
    hashes = F.transform(starts, lambda start: F.xxhash64(*window(start)))
    all_differ = F.size(F.array_distinct(hashes)) == F.size(words) - (REPEAT_WINDOW - 1)
    windows = F.transform(
        starts,
        lambda at: F.struct(
            F.concat_ws(" ", *window(at)).alias("words"), at.alias("start")
        ),
    )
    counted = let(let(F.sort_array(windows), repeated_starts), covered)
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0).when(all_differ, 0).otherwise(counted)
    )


def compute_text_metrics(text: Column) -> Column:
    """A struct of the counts that the rules use. Words are split at ASCII white space, lines at line feeds."""

    def measures(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_matches(text, WORD_PATTERN),
        lambda words: let(worded_lines, lambda lines: measures(words, lines)),
    )


def _build_quality_rules(limits: QualityThresholds) -> dict[str, Column]:
    return {
        "too_short": F.col("n_words") < limits.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > limits.repeated_words_percent * F.col("n_words"),
        "symbol_heavy": 100 * F.col("n_symbols")
        > limits.symbols_per_100_words * F.col("n_words"),
        "duplicate_lines": 100 * F.col("n_dup_lines")
        > limits.duplicate_lines_percent * F.col("n_lines"),
    }


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Alpha and beta for rows of `failures` in `documents`, by Kleinman's method of moments.

    Every host weighs the same, so one that holds a third of the corpus does not become the prior.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, noise = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    mean = mean or 0.0
    weight = MAX_PRIOR_WEIGHT
    if variance and noise < 1:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        if correlation > 0:
            weight = min(max(1 / correlation - 1, MIN_PRIOR_WEIGHT), MAX_PRIOR_WEIGHT)
    return mean * weight, (1 - mean) * weight


def evaluate_hosts(
    judged: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Each `host` of rows with `failed_rules`: its shrunk `host_failure_rate`, and whether it is `host_rejected`."""
    counts = judged.filter(F.col("host").isNotNull()).groupBy("host")
    counts = counts.agg(
        F.count("*").alias("documents"),
        F.count_if(F.size("failed_rules") > 0).alias("failures"),
    )
    hosts = store(counts, "host_failures")
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    rejected = rate > limits.host_failure_rate
    return hosts.select(
        "host", rate.alias("host_failure_rate"), rejected.alias("host_rejected")
    )


def _row_key_columns(host: ColumnOrName) -> dict[str, Column]:
    """All that a verdict depends on, by which rows with a null or shared id are told apart."""
    return {
        "host": as_column(host).cast("string"),
        "text_hash": F.xxhash64(sanitise_text()),
    }


def judge_documents(
    docs: DataFrame,
    host: ColumnOrName = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Each row's measures and `failed_rules`, its host's verdict, and whether it is `kept`.

    `base_failed` marks texts that are too short or repetitive. A row is kept if it breaks no rule
    and its host is not rejected. For web addresses pass `addresses.domain_of(host_of(url))` as `host`.

    A null or empty text has no words and is too short. Rows with a null host are judged alone.
    Repeated rows all count and all come back, a rate equal to a limit passes, and no rows give none.
    """
    identity = [value.alias(name) for name, value in _row_key_columns(host).items()]
    measured = store(
        docs.select(
            "doc_id",
            *identity,
            F.inline(F.array(compute_text_metrics(sanitise_text())))
        ),
        "text_measures",
    )
    rules = _build_quality_rules(limits)
    broken = F.array_compact(
        F.array(*[F.when(fails, name) for name, fails in rules.items()])
    )
    judged = measured.withColumn("failed_rules", broken)
    rejected = F.coalesce("host_rejected", F.lit(False))
    return join_lookup(judged, evaluate_hosts(judged, limits), ["host"], "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (rules["too_short"] | rules["repetitive"]).alias("base_failed"),
        ((F.size("failed_rules") == 0) & ~rejected).alias("kept"),
        "failed_rules",
        "host",
        "host_failure_rate",
        rejected.alias("host_rejected"),
        "text_hash",
    )


def drop_rejected(
    docs: DataFrame,
    host: ColumnOrName = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """The rows of `docs`, with all their columns, that `judge_documents` keeps."""
    return drop_matching_rows(
        docs,
        judge_documents(docs, host, limits).filter(~F.col("kept")),
        **_row_key_columns(host)
    )
