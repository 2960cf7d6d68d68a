"""Signals read from a comma-joined list of languages. Tokens are neither trimmed nor case-folded."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiercraft.functions.numeric import EPSILON, round_half_even

# The text that stands for a null language, and the main language of someone who has none.
NULL_LANGUAGE = "nan"
NO_LANGUAGE = "Unknown"


def language_tokens(languages: Column | str) -> Column:
    """The list as an array. An empty list is one empty token and a null list is the token ``nan``."""
    return F.split(F.coalesce(languages, F.lit(NULL_LANGUAGE)), ",")


def language_count(languages: Column | str, distinct: bool = True) -> Column:
    """Number of tokens, at least 1."""
    tokens = language_tokens(languages)
    return F.size(F.array_distinct(tokens) if distinct else tokens)


def primary_language(languages: Column) -> Column:
    """The first token, or ``Unknown`` for an empty or null list."""
    return F.when(languages != "", F.substring_index(languages, ",", 1)).otherwise(
        NO_LANGUAGE
    )


def entropy_of_counts(counts: Column, total: Column) -> Column:
    """Shannon entropy in bits, to four decimals, of an array of counts that sum to ``total``."""

    def add_term(entropy: Column, count: Column) -> Column:
        share = count / total
        return entropy - share * F.log2(share + EPSILON)

    # Adding zero turns the -0.0 of a single language into 0.0.
    return round_half_even(F.aggregate(counts, F.lit(0.0), add_term), 4) + 0.0


def shannon_entropy(languages: Column | str) -> Column:
    """Entropy of the tokens; 0 for an empty or null list. Sorting keeps very long lists cheap."""

    def from_sorted(tokens: Column) -> Column:
        run_ends = F.filter(
            F.sequence(F.lit(1), F.size(tokens)),
            lambda end: ~F.get(tokens, end - 1).eqNullSafe(F.get(tokens, end)),
        )
        return entropy_of_counts(
            _evaluate_once(run_ends, _adjacent_differences), F.size(tokens)
        )

    return _evaluate_once(F.sort_array(language_tokens(languages)), from_sorted)


def _adjacent_differences(ends: Column) -> Column:
    return F.transform(
        ends, lambda end, index: end - F.coalesce(F.get(ends, index - 1), F.lit(0))
    )


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a variable; an expression used inside a lambda is otherwise redone per element."""
    return F.transform(F.array(value), body)[0]
