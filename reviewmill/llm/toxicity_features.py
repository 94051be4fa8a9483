"""Dense features for toxicity scoring. They depend only on the text and a lexicon."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewmill.llm.words import Words, split_words

# Words are looked up in full and by prefixes of these lengths, to match inflections and compounds.
STEM_LENGTHS = (4, 6)
# A term's strength is a lower bound on the proportion of toxic texts among those that contain it.
STRENGTH_THRESHOLDS = (0.3, 0.5, 0.7, 0.9)
PROXIMITY_WINDOW = 5
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    *("you", "your", "yours", "yourself", "youre", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "toi", "vous", "votre"),
    *("tú", "usted", "ustedes", "vosotros"),
)
# Digits and symbols used in place of letters.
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
}

FEATURES = (
    *(
        f"lexicon_{metric}_{threshold}"
        for threshold in STRENGTH_THRESHOLDS
        for metric in ("density", "variety")
    ),
    "strongest_term",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "log_words",
)


class Lexicon(NamedTuple):
    """Terms and their strengths."""

    terms: pa.Array
    strengths: np.ndarray

    def strengths_of(self, terms: pa.Array) -> np.ndarray:
        """Return the strength of each term, or 0 for unknown terms."""
        return np.append(self.strengths, 0.0)[
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        ]


class TokenisedTexts(NamedTuple):
    """Dictionary-encoded texts: ``codes`` index the distinct ``spellings`` and their normalised forms (``plain``)."""

    words: Words
    codes: np.ndarray
    spellings: pa.Array
    plain: pa.Array
    is_disguised: np.ndarray

    def terms(self) -> list[pa.Array]:
        """Return one array per term type (full word or stem), aligned with ``spellings``. Stems end in ``*``."""
        stems = (
            pc.utf8_slice_codeunits(self.plain, 0, stem_length)
            for stem_length in STEM_LENGTHS
        )
        wildcard_stems = (pc.binary_join_element_wise(stem, "*", "") for stem in stems)
        lengths = pc.utf8_length(self.plain)
        return [
            pc.if_else(pc.greater_equal(lengths, min_length), terms, None)
            for min_length, terms in zip(
                (1, *STEM_LENGTHS), (self.plain, *wildcard_stems)
            )
        ]


def read(texts: pa.Array) -> TokenisedTexts:
    """Tokenise texts and normalise each word to lower-case letters, undoing obfuscation such as "1d1ot"."""
    words = split_words(texts.cast(pa.string()))
    encoded = words.tokens.dictionary_encode()
    lowercased = pc.utf8_lower(encoded.dictionary)
    is_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))

    trimmed = pc.replace_substring_regex(
        lowercased.filter(is_non_alpha), r"^[^\pL\pN@$]+|[^\pL\pN]+$", ""
    )
    needs_decoding = pc.match_substring_regex(
        trimmed, r"[0-9@$!*]\pL|\pL[.\-_]\pL[.\-_]\pL"
    )
    decoded = trimmed
    for symbol, letter in LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, symbol, letter)
    letters_only = pc.replace_substring_regex(
        pc.if_else(needs_decoding, decoded, trimmed), r"[^\pL\pM]+", ""
    )

    is_obfuscated = pc.replace_with_mask(
        is_non_alpha, is_non_alpha, needs_decoding
    ).to_numpy(zero_copy_only=False)
    normalised = pc.replace_with_mask(lowercased, is_non_alpha, letters_only)
    return TokenisedTexts(
        words, encoded.indices.to_numpy(), encoded.dictionary, normalised, is_obfuscated
    )


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Densities and rates are per word; a text with no words gets zeros."""
    tokenised = read(texts)
    text_indices = tokenised.words.owner
    codes = tokenised.codes
    word_counts = np.diff(tokenised.words.bounds)

    def count_per_text(
        positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices[positions], weights, len(texts))

    def find_positions(spelling_mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(spelling_mask)[codes])

    def rate(positions: np.ndarray) -> np.ndarray:
        return count_per_text(positions) / np.maximum(word_counts, 1)

    strength = np.max(
        [lexicon.strengths_of(terms) for terms in tokenised.terms()], axis=0
    )
    columns = []
    for threshold in STRENGTH_THRESHOLDS:
        hits = find_positions(strength >= threshold)
        _, first_indices = np.unique(
            text_indices[hits] * len(strength) + codes[hits], return_index=True
        )
        columns += [rate(hits), count_per_text(hits[first_indices])]

    hits = find_positions(strength >= STRENGTH_THRESHOLDS[0])
    max_strength = np.zeros(len(texts))
    np.maximum.at(max_strength, text_indices[hits], strength[codes[hits]])
    pronoun_positions = find_positions(
        pc.is_in(tokenised.plain, pa.array(SECOND_PERSON))
    )
    columns += [
        max_strength,
        rate(pronoun_positions),
        count_per_text(
            hits,
            strength[codes[hits]]
            * _second_person_proximity(hits, pronoun_positions, text_indices),
        ),
        rate(
            find_positions(
                pc.and_(
                    pc.utf8_is_upper(tokenised.spellings),
                    pc.greater(pc.utf8_length(tokenised.plain), 1),
                )
            )
        ),
        rate(find_positions(pc.match_substring(tokenised.spellings, "!"))),
        rate(find_positions(pc.invert(pc.utf8_is_alnum(tokenised.spellings)))),
        rate(find_positions(tokenised.is_disguised)),
        np.log1p(word_counts),
    ]
    return np.column_stack(columns)


def _second_person_proximity(
    hits: np.ndarray, pronoun_positions: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Score each hit 1 if adjacent to a second-person pronoun, decaying to 0 beyond ``PROXIMITY_WINDOW`` words."""
    proximity = np.zeros(len(hits))
    next_index = np.searchsorted(pronoun_positions, hits)
    for neighbour_index in (
        (next_index - 1, next_index) if len(pronoun_positions) else ()
    ):
        neighbour_position = pronoun_positions.take(neighbour_index, mode="clip")
        gap = np.maximum(np.abs(neighbour_position - hits) - 1, 0)
        proximity = np.maximum(
            proximity,
            (text_indices[neighbour_position] == text_indices[hits])
            * (1 - gap / PROXIMITY_WINDOW),
        )
    return proximity
