"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random bipolar (+1/-1) vector. An n-gram binds its letters by multiplying their vectors,
each rotated by its position. A text's profile bundles its n-grams by summing their vectors, and a language's
prototype does the same over all its training texts. N-grams are weighted by the square root of their count, so
that a few frequent ones do not dominate. A text is assigned the language whose prototype has the highest cosine
similarity to its profile.
"""

import hashlib
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from samplelake.llm.corpus import (
    make_batch_udf,
    map_batches,
    utf8_bytes,
    with_struct_fields,
)

UNDETERMINED = "und"

# An n-gram is three 21-bit code points packed into one integer.
NGRAM_SIZE = 3
LETTER_BITS = 21
SPACE_CODE_POINT = ord(" ")

# Number of texts and of n-grams processed per batch when building profiles.
TEXT_BATCH_SIZE = 128
NGRAM_BATCH_SIZE = 512

# Limits the model size. Training data with more distinct labels is assumed to be a mistake and rejected.
MAX_LANGUAGES = 2_000


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and a unit-length prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


def train_language_model(examples: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Train one prototype per ``lang`` on the full ``text``. Rows with no label or no letters are ignored.

    Bundling is linear, so n-grams are counted first, which spreads a dominant language over all tasks.
    """
    if dimensions <= 0 or dimensions % 8:
        raise ValueError("dimensions must be a positive multiple of 8")
    profiler = NgramProfiler(dimensions)

    def count_ngrams(languages: list[str], texts: list[bytes]) -> Iterator[list]:
        for language in set(languages):
            ngrams = [
                profiler.grams(text)
                for label, text in zip(languages, texts)
                if label == language
            ]
            ngrams, counts = np.unique(np.concatenate(ngrams), return_counts=True)
            yield [[language] * len(ngrams), ngrams, counts]

    def bundle_ngrams(
        languages: list[str], ngrams: list[int], counts: list[int]
    ) -> Iterator[list]:
        labels = np.array(languages, object)
        ngrams = np.array(ngrams)
        counts = np.array(counts)
        for language in set(languages):
            # Integer weights sum exactly in any order, so the model does not depend on the partitioning.
            weights = np.rint(1024 * np.sqrt(counts[labels == language]))
            [profile] = profiler.bundle(
                [(ngrams[labels == language], weights)], np.float64
            )
            yield [
                [language] * dimensions,
                np.arange(dimensions),
                profile.astype(np.int64),
            ]

    labelled_df = examples.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), utf8_bytes()
    )
    counts_df = (
        map_batches(labelled_df, count_ngrams, "lang string, gram long, uses long")
        .groupBy("lang", "gram")
        .sum("uses")
    )
    partial_sums = map_batches(
        counts_df, bundle_ngrams, "lang string, axis long, value long"
    ).groupBy("lang", "axis")
    vectors = partial_sums.agg(F.sum("value").alias("value")).groupBy("lang")
    vectors = vectors.agg(
        sort_array(collect_list(struct("axis", "value")))["value"].alias("vector")
    )
    prototype_rows = vectors.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(prototype_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    prototypes = np.array([row.vector for row in prototype_rows], np.float64).reshape(
        len(prototype_rows), dimensions
    )
    return LanguageModel(
        [row.lang for row in prototype_rows], _l2_normalize(prototypes)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its cosine similarity clipped to [0, 1], based only on the full ``text``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no languages.
    Ties go to the first language in sorted order. All rows and input columns are preserved, except that
    existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    languages = model.languages
    prototypes = documents.sparkSession.sparkContext.broadcast(model.prototypes)
    profiler = NgramProfiler(model.prototypes.shape[1])

    def predict_batch(texts: pa.Array) -> list[tuple]:
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        for start in range(0, len(texts) if languages else 0, TEXT_BATCH_SIZE):
            profiles = profiler.profiles(
                texts[start : start + TEXT_BATCH_SIZE].to_pylist()
            )
            similarities = (
                _l2_normalize(profiles.astype(np.float64)) @ prototypes.value.T
            )
            scores = similarities.max(axis=1).clip(0, 1).round(6).tolist()
            for row in np.flatnonzero(profiles.any(axis=1)):
                predictions[start + row] = (
                    languages[similarities[row].argmax()],
                    scores[row],
                )
        return predictions

    predict_udf = make_batch_udf(
        documents.sparkSession, lambda: predict_batch, "lang_pred string, score double"
    )
    return with_struct_fields(documents, predict_udf(utf8_bytes()))


class NgramProfiler:
    """Converts texts to n-grams and n-grams to profiles, caching case mappings and letter vectors."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self._folded = np.zeros(0, np.int64)
        self._letters = {}

    def grams(self, text: bytes) -> np.ndarray:
        """Return the n-grams of the lowercased words, with one space around each word. Empty if there are no letters."""
        text = text.decode(errors="replace")
        if not any(map(str.isalpha, text)):
            return np.zeros(0, np.int64)
        code_points = self._fold(
            np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        )
        is_word_char = code_points != SPACE_CODE_POINT
        code_points = code_points.compress(
            np.append(True, is_word_char[1:] | is_word_char[:-1])
        )
        return (
            code_points[:-2] << 2 * LETTER_BITS
            | code_points[1:-1] << LETTER_BITS
            | code_points[2:]
        )

    def profiles(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return one profile vector per text."""
        ngram_counts = (
            np.unique(self.grams(text), return_counts=True) for text in texts
        )
        return self.bundle(
            [
                (ngrams, np.rint(16 * np.sqrt(counts)))
                for ngrams, counts in ngram_counts
            ],
            np.float32,
        )

    def bundle(
        self, weighted_ngrams: Sequence[tuple[np.ndarray, np.ndarray]], dtype: type
    ) -> np.ndarray:
        """Return the weighted sum of n-gram vectors for each ``(distinct n-grams, weights)`` pair."""
        ngrams, columns = np.unique(
            np.concatenate([ngrams for ngrams, _ in weighted_ngrams]),
            return_inverse=True,
        )
        rows = np.repeat(
            np.arange(len(weighted_ngrams)),
            [len(ngrams) for ngrams, _ in weighted_ngrams],
        )
        weights = np.zeros((len(weighted_ngrams), len(ngrams)), dtype)
        weights[rows, columns] = np.concatenate(
            [values for _, values in weighted_ngrams]
        )
        negative_sums = np.zeros((len(weighted_ngrams), self.dimensions), dtype)
        for start in range(0, len(ngrams), NGRAM_BATCH_SIZE):
            batch_slice = slice(start, start + NGRAM_BATCH_SIZE)
            negative_sums += weights[:, batch_slice] @ np.unpackbits(
                self._bind(ngrams[batch_slice]), axis=1
            ).astype(dtype)
        return weights.sum(axis=1, keepdims=True) - 2 * negative_sums

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return n-gram vectors as packed bits. A set bit represents -1, so multiplication is XOR."""
        bit_shifts = np.arange(NGRAM_SIZE)[:, None] * LETTER_BITS
        code_points, inverse = np.unique(
            ngrams >> bit_shifts & (1 << LETTER_BITS) - 1, return_inverse=True
        )
        letter_vectors = np.stack(
            [self._letter(code_point) for code_point in code_points.tolist()]
        )
        rotated = [
            np.roll(letter_vectors, position, axis=1)[indices]
            for position, indices in enumerate(inverse.reshape(NGRAM_SIZE, -1))
        ]
        return np.bitwise_xor.reduce(rotated)

    def _letter(self, code_point: int) -> np.ndarray:
        if code_point not in self._letters:
            random_bytes = hashlib.shake_128(code_point.to_bytes(4)).digest(
                self.dimensions // 8
            )
            self._letters[code_point] = np.frombuffer(random_bytes, np.uint8)
        return self._letters[code_point]

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        """Lowercase letters and combining marks, and map every other code point to a space."""
        if (pad_length := int(code_points.max()) + 1 - len(self._folded)) > 0:
            self._folded = np.pad(self._folded, (0, pad_length))
        folded = self._folded.take(code_points)
        if folded.all():
            return folded
        for code_point in np.unique(code_points[folded == 0]).tolist():
            is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
            self._folded[code_point] = (
                ord(chr(code_point).lower()[0]) if is_word_char else SPACE_CODE_POINT
            )
        return self._folded.take(code_points)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
