"""Quality rules combined by weak supervision, implemented with built-in Spark functions.

Each rule votes for a text, votes against it, or abstains. Expectation-maximisation (EM) estimates each rule's
accuracy from the votes alone (Dawid and Skene, 1979), and texts are filtered on their posterior probability of being
good. Unlike requiring every rule to pass, this stops one unreliable rule from rejecting a text the others accept.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import (
    let,
    materialize_any,
    text_or_empty,
    with_struct_fields,
)
from martwright.sources.workspace import fresh_name

log = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Limits the vote patterns collected to the driver to 3 ** _MAX_RULES.
_MAX_RULES = 12
# Priors: most texts are good, a rule is rarely wrong about a good text, and a bad text fails about half of the
# rules. _PRIOR_DOCUMENTS is the weight of these priors, as a pseudo-count of documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.5
_PRIOR_DOCUMENTS = 20
_CONVERGED, _MAX_PASSES = 1e-7, 10_000

_TERMINAL_PUNCTUATION = r"[.!?…。！？][\s&&[^\n]]*+[\"'”’»)]?[\s&&[^\n]]*+(?:\n|\z)"


def _duplicate_positions(
    entries: Column,
    key: Callable[[Column], Column],
    position: Callable[[Column], Column],
) -> Column:
    """Return the ``position`` of each entry with a duplicate ``key``. Sorting makes duplicates adjacent."""

    def find_positions(ordered: Column) -> Column:
        dup_indices = F.filter(
            F.sequence(F.lit(1), F.size(ordered) - 1),
            lambda i: key(ordered[i]) == key(ordered[i - 1]),
        )
        pairs = F.transform(
            dup_indices,
            lambda i: F.array(position(ordered[i - 1]), position(ordered[i])),
        )
        return F.when(
            F.size(ordered) > 1, F.array_distinct(F.flatten(pairs))
        ).otherwise(F.array())

    return let(F.sort_array(entries), find_positions)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are first sorted as 64-bit integers, with a hash in the high 32 bits and the position in the low 32.
    Only those that share a hash are then compared as strings, which rules out collisions and keeps the count exact.
    """

    def pack_trigram(last_word: Column, pos: Column) -> Column:
        return F.shiftleft(
            F.hash(words[pos], words[pos + 1], last_word).cast("bigint"), 32
        ).bitwiseOR(pos)

    def get_trigram(pos: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias("words"),
            pos.alias("at"),
        )

    packed = F.transform(F.slice(words, 3, F.size(words)), pack_trigram)
    candidates = _duplicate_positions(
        packed,
        lambda n: F.shiftright(n, 32),
        lambda n: n.bitwiseAND(0xFFFFFFFF).cast("int"),
    )
    dup_positions = _duplicate_positions(
        F.transform(candidates, get_trigram),
        lambda trigram: trigram["words"],
        lambda trigram: trigram["at"],
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(dup_positions, lambda pos: F.array(pos, pos + 1, pos + 2))
            )
        )
    )


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of the text metrics used by the quality rules.

    Words are delimited by ASCII whitespace. Combining marks count as letters.
    """
    text = text_or_empty(text)

    def build_metrics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        condensed = parts["outline"]
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(condensed, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_finished_lines": F.regexp_count(condensed, F.lit(_TERMINAL_PUNCTUATION)),
            "n_capitals": F.regexp_count(condensed, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(condensed, F.lit(r"[^\s\p{L}]")),
            "n_letterless_words": F.regexp_count(
                condensed, F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")
            ),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in metrics.items())
        )

    parts = F.struct(
        F.regexp_extract_all(text, F.lit(r"\S+"), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        # Collapse each run of lowercase words to one letter to speed up the repeated regex scans.
        F.regexp_replace(
            text, r"[\p{Ll}\p{Lo}\p{M}][a-z \p{Ll}\p{Lo}\p{M}]*(?<! )", "a"
        ).alias("outline"),
    )
    return let(parts, build_metrics)


@dataclass(frozen=True)
class Rule:
    """Votes 1 if the metric computed by ``figure`` is within ``usual``, -1 if outside ``tolerable``, otherwise 0."""

    name: str
    figure: Callable[[Column], Column]
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, metrics: Column) -> Column:
        value = self.figure(metrics)
        return (
            F.when(value.between(*self.usual), 1)
            .when(~value.between(*self.tolerable), -1)
            .otherwise(0)
        )


def ratio(
    numerator: str, denominator: str, least: int = 1
) -> Callable[[Column], Column]:
    """Build a ratio of two metrics. It is null if the denominator is below ``least``, so the rule abstains."""
    return lambda metrics: F.when(
        metrics[denominator] >= least, metrics[numerator] / metrics[denominator]
    )


RULES = (
    Rule(
        "word_length", ratio("word_chars", "n_words"), usual=(4.5, 7), tolerable=(3, 10)
    ),
    Rule("symbols", ratio("n_symbols", "n_words"), usual=(0, 0.02), tolerable=(0, 0.1)),
    Rule(
        "letters",
        ratio("n_non_letters", "word_chars"),
        usual=(0, 0.08),
        tolerable=(0, 0.25),
    ),
    Rule(
        "letterless_words",
        ratio("n_letterless_words", "n_words"),
        usual=(0, 0.05),
        tolerable=(0, 0.2),
    ),
    Rule(
        "capitals",
        ratio("n_capitals", "word_chars"),
        usual=(0, 0.1),
        tolerable=(0, 0.4),
    ),
    Rule(
        "repeated_words",
        ratio("n_repeat_words", "n_words"),
        usual=(0, 0.2),
        tolerable=(0, 0.5),
    ),
    Rule(
        "repeated_lines",
        ratio("n_dup_lines", "n_lines", least=3),
        usual=(0, 0.1),
        tolerable=(0, 0.5),
    ),
    Rule(
        "finished_lines",
        ratio("n_finished_lines", "n_lines", least=3),
        usual=(0.9, 1),
        tolerable=(0.3, 1),
    ),
)


@dataclass(frozen=True)
class VoteModel:
    """The fraction of good texts and each rule's accuracy on good and bad texts, excluding abstentions."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def log_odds(self) -> tuple[float, list[dict[int, float]]]:
        """Return the prior log odds that a text is good, and each rule's weight for each possible vote.

        A rule that does no better than chance gets zero weight, so a positive vote never lowers the odds.
        """
        weights = [
            {
                1: max(math.log(sensitivity / (1 - specificity)), 0.0),
                0: 0.0,
                -1: min(math.log((1 - sensitivity) / specificity), 0.0),
            }
            for sensitivity, specificity in zip(self.on_good, self.on_bad)
        ]
        return math.log(self.good_share / (1 - self.good_share)), weights

    def probability(self, votes: Sequence[Column]) -> Column:
        prior, weights = self.log_odds()
        contributions = (
            F.lit([weight[-1], weight[0], weight[1]])[vote + 1]
            for vote, weight in zip(votes, weights)
        )
        return 1 / (1 + F.exp(-sum(contributions, F.lit(prior))))


def _em_step(
    model: VoteModel, pattern_counts: Mapping[tuple[int, ...], int]
) -> VoteModel:
    """Run one EM iteration: compute expected good and bad counts per vote pattern, then re-estimate the model."""
    prior, weights = model.log_odds()
    good_counts = {
        votes: count
        / (
            1
            + math.exp(
                -prior - sum(weight[vote] for vote, weight in zip(votes, weights))
            )
        )
        for votes, count in pattern_counts.items()
    }
    bad_counts = {
        votes: count - good_counts[votes] for votes, count in pattern_counts.items()
    }

    def smooth_rate(hits: float, total: float, prior_rate: float) -> float:
        return (hits + prior_rate * _PRIOR_DOCUMENTS) / (total + _PRIOR_DOCUMENTS)

    def estimate_accuracy(
        rule_index: int,
        counts: Mapping[tuple[int, ...], float],
        correct_vote: int,
        prior_rate: float,
    ) -> float:
        hits = sum(
            count
            for votes, count in counts.items()
            if votes[rule_index] == correct_vote
        )
        return smooth_rate(
            hits,
            sum(count for votes, count in counts.items() if votes[rule_index]),
            prior_rate,
        )

    return VoteModel(
        smooth_rate(
            sum(good_counts.values()), sum(pattern_counts.values()), _PRIOR_GOOD_SHARE
        ),
        tuple(
            estimate_accuracy(rule_index, good_counts, 1, _PRIOR_ON_GOOD)
            for rule_index in range(len(weights))
        ),
        tuple(
            estimate_accuracy(rule_index, bad_counts, -1, _PRIOR_ON_BAD)
            for rule_index in range(len(weights))
        ),
    )


def fit_vote_model(votes: DataFrame) -> VoteModel:
    """Fit the model by running EM to convergence. ``votes`` has one column per rule.

    Document counts per vote pattern are sufficient statistics, so fitting needs only one aggregation over the data.
    """
    num_rules = len(votes.columns)
    if not 0 < num_rules <= _MAX_RULES:
        raise ValueError(f"there must be 1 to {_MAX_RULES} rules, not {num_rules}")
    pattern_counts = {
        row[:-1]: row[-1]
        for row in sorted(votes.groupBy(*votes.columns).count().collect())
    }
    model = VoteModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * num_rules, (_PRIOR_ON_BAD,) * num_rules
    )
    for _ in range(_MAX_PASSES):
        previous_model, model = model, _em_step(model, pattern_counts)
        old_params, new_params = (
            (m.good_share, *m.on_good, *m.on_bad) for m in (previous_model, model)
        )
        if math.dist(old_params, new_params) < _CONVERGED:
            return model
    log.warning(
        "the votes pin the rules' accuracies down so weakly that %d passes did not settle them",
        _MAX_PASSES,
    )
    return model


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    text: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add the ``REPORTED_METRICS`` columns, ``base_failed``, ``kept``, ``quality_probability`` and ``objections``.

    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words (including null and empty texts) or with mostly
    repeated words. These are always rejected. Any other text is kept if its probability is at least ``threshold``.
    ``objections`` lists the rules that voted against it. Duplicate rows are each counted and get the same result.

    Metrics are computed once and the rows are materialized to shared storage for reuse in fitting and scoring.
    Only vote patterns are shuffled. If ``keep_text`` is false, the text column is neither written nor returned.
    """
    metrics_col = fresh_name("counts")
    with_metrics = materialize_any(
        docs.withColumn(metrics_col, compute_text_metrics(text)).drop(
            *([] if keep_text else [text])
        )
    )
    metrics = F.col(metrics_col)
    votes = [rule.vote(metrics) for rule in rules]
    model = fit_vote_model(
        with_metrics.select(
            *(vote.alias(f"rule_{index}") for index, vote in enumerate(votes))
        )
    )

    probability = model.probability(votes)
    is_repetitive = (
        100 * metrics["n_repeat_words"] > MAX_REPEATED_PERCENT * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < MIN_WORDS) | is_repetitive
    failed_rules = F.array(
        *(F.when(vote < 0, rule.name) for rule, vote in zip(rules, votes))
    )
    result = F.struct(
        *(metrics[name].alias(name) for name in REPORTED_METRICS),
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= threshold)).alias("kept"),
        probability.alias("quality_probability"),
        F.array_compact(failed_rules).alias("objections"),
    )
    return with_struct_fields(with_metrics, result).drop(metrics_col)
