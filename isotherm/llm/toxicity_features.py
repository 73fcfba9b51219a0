"""The dense features of a text that the toxicity model sees."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isotherm.llm.arrays import (
    WordBatch,
    normalize_words,
    byte_lookup_table,
    pack_binary,
    split_words,
    unique_counts,
    unpack_binary,
)

# Everyday English insults and profanity. They count even where the labelled texts happen to lack them.
SEED_LEXICON = (
    "asshole bastard bitch cretin crap dumb dumbass fuck fucking idiot idiots imbecile jerk loser losers moron "
    "morons pathetic scum scumbag shit stupid worthless"
).split()

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves you're u du dich dir dein deine euch euer tu te toi ton vous votre "
    "tú ti tus usted ustedes vosotros"
).split()

# Digits and signs that are written for letters, and those letters.
_DEOBFUSCATION_TABLE = np.frombuffer(
    bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8
)

# A sign or digit between letters, or one letter three times running.
_OBFUSCATION_REGEX = "|".join(
    [r"[a-z][0-9@$*#!]+[a-z]", *(3 * letter for letter in string.ascii_lowercase)]
)

# Inflected and compound words share their first letters, so stems of these lengths enter the lexicon too.
_STEM_LENGTHS = range(3, 8)

# The lexicons are nested: each holds the entries of at least one of these strengths.
STRENGTH_THRESHOLDS = (0.4, 0.55, 0.7, 0.85)

# A smoothed density counts this many more harmless words, so that one hit in a short text weighs less.
_SMOOTHING_WORDS = 100

# The normal quantile of a one-sided 95% bound.
_WILSON_Z_SCORE = 1.645

_CAPITALS, _MARKS, _SIGNS = (
    byte_lookup_table(own.encode())
    for own in (string.ascii_uppercase, "!?", string.punctuation)
)


def entry_strength(toxic, uses, base_rate: float):
    """How far the toxic share of an entry's uses surely lies above the base rate, as a share of the way to 1.

    This is Wilson's lower bound, so an entry with few uses is weak. It takes arrays or columns.
    """
    spread = (
        _WILSON_Z_SCORE
        * (toxic * (uses - toxic) / uses + _WILSON_Z_SCORE**2 / 4) ** 0.5
    )
    return (
        (toxic + _WILSON_Z_SCORE**2 / 2 - spread) / (uses + _WILSON_Z_SCORE**2)
        - base_rate
    ) / (1 - base_rate)


@dataclass(frozen=True)
class Lexicon:
    """Learnt terms and stems, with their ``uses`` in all training texts and in the ``toxic`` ones.

    A text uses a term once at most, and a stem once for each different term that has it.
    """

    entries: pa.Array
    uses: np.ndarray
    toxic: np.ndarray
    base_rate: float

    def strengths(
        self, spelling: pa.Array, terms: WordBatch, labels: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the terms that are listed under this spelling of their vocabulary, and their strengths.

        Given the ``labels`` of training texts, each is judged without its own uses, as a new text is.
        """
        found = pc.index_in(spelling, self.entries).fill_null(-1).to_numpy()
        listed = np.flatnonzero((found >= 0).take(terms.codes))
        owners = terms.owners[listed]
        entries = found[terms.codes[listed]]
        toxic = self.toxic[entries]
        uses = self.uses[entries]
        if labels is not None:
            used = WordBatch(
                terms.vocabulary, terms.codes[listed], owners, terms.n_texts
            ).distinct()
            pairs, counts = unique_counts(used.owners << 32 | found[used.codes])
            own = counts[np.searchsorted(pairs, owners << 32 | entries)]
            toxic = toxic - own * labels[owners]
            uses = np.maximum(uses - own, 1)
        return listed, entry_strength(toxic, uses, self.base_rate)


def extract_terms(words: WordBatch) -> WordBatch:
    """The words bare and undisguised. Those of punctuation alone are left out."""
    data, bounds = unpack_binary(normalize_words(words.vocabulary))
    return words.respelled(
        pack_binary(_DEOBFUSCATION_TABLE.take(data), bounds, pa.string())
    )


def extract_stems(terms: pa.Array) -> Iterator[pa.Array]:
    """For each stem length, the stem of each term. It is empty unless the term is longer."""
    for letters in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, letters), "-", ""
        )
        yield pc.if_else(pc.greater(pc.utf8_length(terms), letters), stems, "")


def compute_dense_features(
    texts: pa.Array, lexicon: Lexicon, labels: np.ndarray | None = None
) -> dict[str, np.ndarray]:
    """Lexicon densities, nearness to a second person, and rates of capitals, punctuation and disguise."""
    words = split_words(texts)
    terms = extract_terms(words)
    by_term = _expand_vocabulary_mask(
        terms, pc.is_in(terms.vocabulary, pa.array(SEED_LEXICON))
    ).astype(np.float32)
    np.maximum.at(by_term, *lexicon.strengths(terms.vocabulary, terms, labels))
    by_either = by_term.copy()
    for stems in extract_stems(terms.vocabulary):
        np.maximum.at(by_either, *lexicon.strengths(stems, terms, labels))

    # The surest lexicons come first, since a tree takes the first of several equally good features.
    features = {}
    for least in reversed(STRENGTH_THRESHOLDS):
        for kind, strengths in {"term_or_stem": by_either, "term": by_term}.items():
            density = _masked_word_fraction(terms, strengths >= least)
            features[f"{kind}_density_{least}"] = density
            features[f"{kind}_smoothed_{least}"] = (
                density * terms.counts / (terms.counts + _SMOOTHING_WORDS)
            )

    data, bounds = unpack_binary(texts)
    for name, members in {
        "capitals": _CAPITALS,
        "exclamations": _MARKS,
        "punctuation": _SIGNS,
    }.items():
        counts = np.diff(np.searchsorted(np.flatnonzero(members.take(data)), bounds))
        features[name] = counts / np.maximum(np.diff(bounds), 1)
    addressed = _expand_vocabulary_mask(
        terms, pc.is_in(terms.vocabulary, pa.array(SECOND_PERSON_PRONOUNS))
    )
    shouted = pc.and_(
        pc.utf8_is_upper(words.vocabulary),
        pc.greater(pc.utf8_length(words.vocabulary), 2),
    )
    disguised = pc.match_substring_regex(
        pc.ascii_lower(words.vocabulary), _OBFUSCATION_REGEX
    )
    return features | {
        "second_person": _masked_word_fraction(terms, addressed),
        "nearness": _pronoun_proximity(
            terms,
            np.flatnonzero(by_either >= STRENGTH_THRESHOLDS[1]),
            np.flatnonzero(addressed),
        ),
        "shouted": _masked_word_fraction(
            words, _expand_vocabulary_mask(words, shouted)
        ),
        "disguised": _masked_word_fraction(
            words, _expand_vocabulary_mask(words, disguised)
        ),
    }


def _expand_vocabulary_mask(words: WordBatch, in_vocabulary: pa.Array) -> np.ndarray:
    return in_vocabulary.to_numpy(zero_copy_only=False).take(words.codes)


def _masked_word_fraction(words: WordBatch, marked: np.ndarray) -> np.ndarray:
    return np.bincount(words.owners[marked], minlength=words.n_texts) / np.maximum(
        words.counts, 1
    )


def _pronoun_proximity(
    words: WordBatch, hits: np.ndarray, pronouns: np.ndarray
) -> np.ndarray:
    """For each text, one over the least distance in words between a lexicon hit and a pronoun; else 0."""
    nearness = np.zeros(words.n_texts)
    if len(pronouns):
        after = np.searchsorted(pronouns, hits)
        for beside in (
            pronouns.take(after, mode="clip"),
            pronouns.take(after - 1, mode="clip"),
        ):
            same_text = words.owners[beside] == words.owners[hits]
            np.maximum.at(
                nearness,
                words.owners[hits],
                same_text / np.maximum(abs(beside - hits), 1),
            )
    return nearness
