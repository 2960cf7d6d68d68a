"""Dense features for toxicity scoring. They depend only on the text and do not grow with its length.

Every word is looked up in the lexicon, and lexicon features are computed over the passage with the highest total term
weight. All other features are rates over the whole text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tiercraft.functions.hashing import GOLDEN_GAMMA
from tiercraft.llm.arrays import (
    HashTable,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from tiercraft.llm.words import Words, in_range, to_space_delimited_bytes

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves u ur "
    "du dich dir dein deine euch euer "
    "tu toi te ton ta tes vous votre "
    "tú ti tus usted ustedes vosotros"
)
# Maps symbols used to obfuscate a word to the letters they replace.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
    "*": "x",
}

TERM_KINDS = ("word", "stem")
GRADES = ("weak", "fair", "strong")
FEATURES = (
    *(
        f"{grade}_{kind}_{measure}"
        for kind in TERM_KINDS
        for grade in GRADES
        for measure in ("count", "density")
    ),
    "fair_term_count",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)
_PREFIX_BYTES = 4
_PASSAGE_WORDS = 150
# Weight per grade. The last entry (index -1) is for words that are not in the lexicon.
_SEVERITY_WEIGHTS = np.array([1, 3, 9, 0], np.int8)


@dataclass(frozen=True)
class Reading:
    """A batch of texts tokenised into runs of letters, lower-cased and with leetspeak decoded."""

    raw: np.ndarray
    byte_offsets: np.ndarray
    capitals: np.ndarray
    letters: np.ndarray
    disguised: np.ndarray
    words: Words

    @classmethod
    def of(cls, texts: pa.Array) -> "Reading":
        """Tokenise texts. Non-ASCII characters count as letters, except Latin-1 symbols and general punctuation."""
        raw, offsets = to_space_delimited_bytes(texts)
        is_upper = in_range(raw, "A", "Z")
        accented = np.flatnonzero(raw == 0xC3) + 1
        is_upper[accented] = raw[accented] < 0x9F
        normalised = raw | is_upper.view(np.uint8) * np.uint8(32)
        is_letter = in_range(normalised, "a", "z") | (raw > 0x7F)
        for lead, width in ((0xC2, 2), (0xE2, 3)):
            is_letter[
                np.minimum(
                    np.flatnonzero(raw == lead)[:, None] + np.arange(width),
                    len(raw) - 1,
                )
            ] = False

        replacements = np.zeros(256, np.uint8)
        replacements[list(map(ord, LEETSPEAK_MAP))] = list(
            map(ord, LEETSPEAK_MAP.values())
        )
        candidates = (
            np.flatnonzero(
                is_letter[:-2]
                & ~is_letter[1:-1]
                & is_letter[2:]
                & (raw[1:-1] > ord(" "))
            )
            + 1
        )
        obfuscated = candidates[replacements[raw[candidates]] > 0]
        normalised[obfuscated], is_letter[obfuscated] = (
            replacements[raw[obfuscated]],
            True,
        )
        return cls(
            raw,
            offsets,
            is_upper,
            is_letter,
            obfuscated,
            Words.where(normalised, offsets, is_letter),
        )

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each word and its stem. Stems match word forms not seen in the labelled texts."""
        return self.words.hashes(), self.words.hashes(_PREFIX_BYTES) + GOLDEN_GAMMA


def extract_text_features(texts: pa.Array, lexicon: HashTable) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. The lexicon maps terms to their index in ``GRADES``."""
    parsed = Reading.of(texts)
    words = parsed.words
    terms = parsed.terms()
    n_words = np.maximum(parsed.words.counts, 1)
    grades = _mask_outside_worst_passage(
        np.array([lexicon.get(hashes) for hashes in terms]), words.offsets
    )
    columns = []
    for term_grades in grades:
        for min_grade in range(len(GRADES)):
            n_hits = _count_true_per_text(term_grades >= min_grade, words.offsets)
            columns += [n_hits, n_hits / np.minimum(n_words, _PASSAGE_WORDS)]

    hits = np.flatnonzero(np.maximum(*grades) >= GRADES.index("fair"))
    text_ids = np.searchsorted(words.offsets, hits, "right") - 1
    start = words.offsets[text_ids]
    stop = words.offsets[text_ids + 1]
    is_pronoun = (
        HashTable.of(Reading.of(pa.array([SECOND_PERSON_PRONOUNS])).terms()[0]).get(
            terms[0]
        )
        >= 0
    )
    pronouns = np.concatenate([[-1], np.flatnonzero(is_pronoun), [len(is_pronoun)]])
    nearest = pronouns[np.searchsorted(pronouns, hits) - [[1], [0]]]
    inverse_distance = (
        ((nearest >= start) & (nearest < stop)) / np.maximum(abs(nearest - hits), 1)
    ).max(axis=0)
    proximity = np.zeros(len(texts))
    np.maximum.at(proximity, text_ids, inverse_distance)

    columns += [
        np.bincount(text_ids, minlength=len(texts)),
        _count_true_per_text(is_pronoun, words.offsets) / n_words,
        proximity,
    ]
    is_punctuation = (
        (parsed.raw > ord(" ")) & ~parsed.letters & ~in_range(parsed.raw, "0", "9")
    )
    for mask in (parsed.capitals, is_punctuation, parsed.raw == ord("!")):
        columns.append(
            segment_sums(mask, parsed.byte_offsets, np.int32)
            / np.diff(parsed.byte_offsets)
        )
    return np.column_stack(
        [
            *columns,
            np.diff(np.searchsorted(parsed.disguised, parsed.byte_offsets)) / n_words,
        ]
    )


def _mask_outside_worst_passage(grades: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``grades[kind, word]`` with -1 outside each text's highest-weight passage. Ties go to the earliest."""
    weights = _SEVERITY_WEIGHTS[grades].sum(axis=0)
    hits = np.flatnonzero(weights)
    text_ids = np.searchsorted(offsets, hits, "right") - 1
    cum_weights = lengths_to_offsets(weights[hits])
    stops = np.searchsorted(
        hits, np.minimum(hits + _PASSAGE_WORDS, offsets[text_ids + 1])
    )
    starts = np.lexsort((cum_weights[:-1] - cum_weights[stops], text_ids))[
        run_start_mask(text_ids)
    ]
    passage_hits = hits[concat_ranges(starts, stops[starts] - starts)]
    masked = np.full_like(grades, -1)
    masked[:, passage_hits] = grades[:, passage_hits]
    return masked


def _count_true_per_text(sparse_mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(sparse_mask), offsets))
