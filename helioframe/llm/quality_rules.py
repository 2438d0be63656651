"""Quality filtering with weak supervision: rules vote, and each rule's accuracy is estimated from their agreement.

The label model follows data programming (Ratner et al., 2016). All document processing uses built-in
Spark expressions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.llm.frames import let, text_or_empty
from helioframe.operators.reuse import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

_WORD = r"[^\x20\x09-\x0D]+"
_PLAIN_WORD = r"(?<!\S)\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[.,;:?!]?(?!\S)"
_SENTENCE_END = r"[.?!](?<=\p{L}.)(?!\S)"

# Prior pseudo-counts: each rule is correct in 8 of 10 votes, and 8 of 10 documents are good.
_PRIOR_HITS, _PRIOR_TRIALS = 8, 10
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """The class prior (fraction of good documents) and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document is good given its votes."""
        return 1 / (1 + math.exp(-self._log_odds(votes)))

    def posterior_column(self, votes: Column) -> Column:
        """Return ``posterior`` as a Spark expression over an array column of votes."""
        return 1 / (1 + F.exp(-self._log_odds(votes)))

    def _log_odds(self, votes: Sequence[int] | Column) -> float | Column:
        log_likelihood_ratio = sum(
            votes[rule_index] * _logit(accuracy)
            for rule_index, accuracy in enumerate(self.accuracies)
        )
        return log_likelihood_ratio + _logit(self.good_share)


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_metrics``, ``base_failed``, ``votes``, ``quality_probability`` and ``kept``.

    A text fails the base filter if it has fewer than ``MIN_WORDS`` words or more than ``MAX_REPEATED_PERCENT`` of
    them are in repeated n-grams. The ``rules`` are expressions over the metrics that vote or abstain (null counts as
    abstaining). The label model is fitted to the votes on all texts that pass the base filter, and such a text is
    kept if its probability of being good is at least ``min_probability``; no single rule has a veto.

    Null text is treated as empty, so it fails with all metrics 0. Long texts are not truncated. Duplicate rows and
    rows with null ids each get their own result. Other columns are ignored, and empty input produces an empty result.
    """
    rules = prose_rules() if rules is None else rules
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"Give 1 to {MAX_RULES} rules, so that the table of vote patterns stays small."
        )
    num_words = F.col("n_words")
    metrics_df = docs.select(
        F.col(id_col).alias("doc_id"),
        F.inline(F.array(text_metrics(text_or_empty(text_col)))),
    )
    votes_df = materialize(metrics_df).withColumns(
        {
            "base_failed": (num_words < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * num_words),
            "votes": F.array(
                *(F.coalesce(rule, F.lit(ABSTAIN)) for rule in rules.values())
            ),
        }
    )
    pattern_counts = (
        votes_df.where(~F.col("base_failed")).groupBy("votes").count().collect()
    )
    model = fit_label_model(
        {tuple(votes): count for votes, count in sorted(pattern_counts)}, len(rules)
    )
    probability = model.posterior_column(F.col("votes"))
    return votes_df.withColumns(
        {
            "votes": F.struct(
                *(
                    F.col("votes")[rule_index].alias(name)
                    for rule_index, name in enumerate(rules)
                )
            ),
            "quality_probability": probability,
            "kept": ~F.col("base_failed") & (probability >= min_probability),
        }
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], num_rules: int
) -> LabelModel:
    """Fit the label model by expectation-maximisation on the document counts for each vote pattern.

    Rule accuracies are clamped to at least 0.5 to prevent label switching.
    """
    initial_accuracy = _PRIOR_HITS / _PRIOR_TRIALS
    model = LabelModel(0.5, (initial_accuracy,) * num_rules)
    vote_counts = [
        sum(count for votes, count in pattern_counts.items() if votes[rule_index])
        for rule_index in range(num_rules)
    ]
    while True:
        expected_good, expected_correct = 0.0, [0.0] * num_rules
        for votes, count in pattern_counts.items():
            probability = model.posterior(votes)
            expected_good += count * probability
            for rule_index, vote in enumerate(votes):
                if vote != ABSTAIN:
                    expected_correct[rule_index] += count * (
                        probability if vote == GOOD else 1 - probability
                    )
        accuracies = tuple(
            max(0.5, _smoothed_rate(hits, trials))
            for hits, trials in zip(expected_correct, vote_counts, strict=True)
        )
        previous = model
        model = LabelModel(
            _smoothed_rate(expected_good, sum(pattern_counts.values())), accuracies
        )
        if (
            math.dist(
                (previous.good_share, *previous.accuracies),
                (model.good_share, *accuracies),
            )
            < _TOLERANCE
        ):
            return model


def rule_vote(good: Column | bool = False, bad: Column | bool = False) -> Column:
    """Return a vote column: ``BAD`` if ``bad`` is true, else ``GOOD`` if ``good`` is true, else ``ABSTAIN``."""
    return F.when(F.lit(bad), BAD).when(F.lit(good), GOOD).otherwise(ABSTAIN)


def prose_rules() -> dict[str, Column]:
    """Return quality rules for prose in space-delimited languages. Defect checks abstain if they find no defect."""
    plain_word_ratio = F.try_divide("n_plain_words", "n_words")
    short_word_ratio = F.try_divide("n_short_words", "n_words")
    letter_ratio = F.try_divide("n_letters", "word_chars")
    sentence_length = F.col("n_words") / F.greatest("n_sentences", F.lit(1))
    return {
        "plain_words": rule_vote(
            good=plain_word_ratio >= 0.8, bad=plain_word_ratio < 0.6
        ),
        "function_words": rule_vote(
            good=short_word_ratio.between(0.15, 0.7), bad=short_word_ratio < 0.05
        ),
        "letters": rule_vote(good=letter_ratio >= 0.9, bad=letter_ratio < 0.75),
        "sentences": rule_vote(
            good=(F.col("n_sentences") > 0) & sentence_length.between(3, 40),
            bad=sentence_length > 150,
        ),
        "symbols": rule_vote(bad=F.try_divide("n_symbols", "n_words") > 0.1),
        "shouting": rule_vote(bad=F.try_divide("n_capitals", "n_letters") > 0.5),
        "word_length": rule_vote(
            bad=~F.try_divide("word_chars", "n_words").between(2.5, 12)
        ),
        "repeated_lines": rule_vote(bad=F.try_divide("n_dup_lines", "n_lines") > 0.3),
        "repeated_passages": rule_vote(
            bad=F.try_divide("n_repeat_words", "n_words") > 0.2
        ),
        "variety": rule_vote(bad=F.col("n_distinct_words") < 2 * F.sqrt("n_words")),
    }


def text_metrics(text: Column) -> Column:
    """Return a struct of counts computed over the full text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words covered by any n-gram of ``REPEAT_WINDOW`` words that occurs more than
    once. A plain word has ordinary prose spelling; a short word is a plain word of at most three characters.
    """

    def compute_metrics(parsed: Column) -> Column:
        words = parsed["words"]
        plain_words = parsed["plain"]
        lines = parsed["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_plain_words": F.size(plain_words),
            "n_short_words": F.size(
                F.filter(plain_words, lambda word: F.length(word) <= 3)
            ),
            "n_letters": F.length(
                F.regexp_replace(F.concat_ws("", words), r"[^\p{L}\p{M}]+", "")
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_sentences": F.regexp_count(text, F.lit(_SENTENCE_END)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parsed = F.struct(
        F.regexp_extract_all(text, F.lit(_WORD), 0).alias("words"),
        F.regexp_extract_all(text, F.lit(_PLAIN_WORD), 0).alias("plain"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
    )
    return let(parsed, compute_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no duplicate n-gram hashes, so n-grams are only sorted and compared for those that do.
    """
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram["window"] == prev_ngram["window"]) | (
                ngram["window"] == next_ngram["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        new_word_counts = F.transform(
            repeated_starts,
            lambda start, i: F.least(
                start - F.get(repeated_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("window"), start.alias("start")
        ),
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            let(let(F.sort_array(ngrams), find_repeated_starts), count_covered_words)
        )
    )


def _smoothed_rate(hits: float, trials: float) -> float:
    return (hits + _PRIOR_HITS) / (trials + _PRIOR_TRIALS)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
