"""Language identification using multinomial logistic regression on TF-IDF weighted character n-grams."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    create_map,
    lit,
    xxhash64,
)

from holdfast.llm import batches as arrays
from holdfast.llm.batches import Batches
from holdfast.llm.ftrl import Example, FtrlOptimizer, fit_temperature, softmax
from holdfast.operators.frames import collect_at_most, spread, top_n_per_group

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.5
MAX_FIT_ROWS = 6000
MAX_LANGUAGES = 256
CALIBRATE_EVERY = 8

LONGEST_GRAM = 3
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
HASH_FACTOR = np.uint32(0x9E3779B1)
SLICE_CHARACTERS = 1 << 20

# Keep batches small enough that a row index and a feature index can be packed into 32 bits.
FEATURE_BATCH_BYTES = 1 << 19


class _NgramFeatures(NamedTuple):
    """Sparse feature vectors in CSR layout, one row per text. A text without letters has no features."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Stores ``weights`` only for ``features`` left nonzero by the L1 penalty."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each row's ``text``, returning ``doc_id``, ``lang_pred`` and a confidence ``score``.

        Ties go to the first language in sort order. Null texts and texts without letters get ``und`` and a score of 0,
        as do all texts if the model had no training data. Other columns are ignored, and rows are scored independently,
        even if their ids are null or duplicated. Empty input produces an empty result.
        """

        def predict(batches: Batches) -> Batches:
            for batch in arrays.split_batches_by_size(
                batches, max_bytes=FEATURE_BATCH_BYTES
            ):
                labels, scores = self._predict(batch["text"])
                predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(
                    labels
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": predicted_languages,
                        "score": scores,
                    }
                )

        texts = docs.select(col("doc_id").cast("bigint"), "text")
        return spread(texts).mapInArrow(
            predict, "doc_id bigint, lang_pred string, score double"
        )

    def keep_identified(
        self, docs: DataFrame, min_confidence: float = MIN_CONFIDENCE
    ) -> DataFrame:
        """Return the rows classified as a known language with at least ``min_confidence``, keeping all columns."""

        def filter_batches(batches: Batches) -> Batches:
            for batch in arrays.split_batches_by_size(
                batches, max_bytes=FEATURE_BATCH_BYTES
            ):
                labels, scores = self._predict(batch["text"])
                yield batch.filter(
                    (labels < len(self.languages)) & (scores >= min_confidence)
                )

        return spread(docs).mapInArrow(filter_batches, docs.schema)

    def _predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            features, values, offsets = _tf_idf(_count_ngrams(texts), self.idf)
            feature_to_row = np.zeros(FEATURES, np.int32)
            feature_to_row[self.features] = np.arange(len(self.features)) + 1
            weights = np.pad(self.weights, ((1, 0), (0, 0)))
            rows = feature_to_row[features]
            logits = [
                values[start:stop] @ weights.take(rows[start:stop], axis=0)
                for start, stop in pairwise(offsets)
            ]
            has_letters = np.diff(offsets) > 0
            probabilities = softmax(np.array(logits)[has_letters] / self.temperature)
            labels[has_letters], scores[has_letters] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return labels, scores


def fit_language_model(
    docs: DataFrame,
    max_fit_rows: int = MAX_FIT_ROWS,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageModel:
    """Train a classifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all of these rows. Weights are fitted on at most ``max_fit_rows`` distinct
    texts, but at least one per language. The sample is hash-based and stratified evenly by language, and every eighth
    example is held out for temperature scaling.
    """
    labelled_df = docs.select("text", "lang").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    counts_df = labelled_df.groupBy("lang").agg(
        count("*").alias("rows"), approx_count_distinct("text").alias("texts")
    )
    language_stats = collect_at_most(counts_df, MAX_LANGUAGES, "languages")
    idf = (
        np.log(
            (1 + sum(stats.rows for stats in language_stats))
            / (1 + _compute_document_frequencies(labelled_df))
        )
        + 1
    )
    sizes = {stats.lang: stats.texts for stats in language_stats}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel(
            languages, idf, np.zeros(0, np.int64), np.zeros((0, 0)), 1.0
        )

    examples = _build_training_examples(
        _sample_by_language(labelled_df, sizes, max_fit_rows), languages, idf
    )
    holdout = examples[CALIBRATE_EVERY - 1 :: CALIBRATE_EVERY]
    del examples[CALIBRATE_EVERY - 1 :: CALIBRATE_EVERY]
    missing_labels = set(range(len(languages))) - {
        example.label for example in examples
    }
    examples += [example for example in holdout if example.label in missing_labels]

    weights = optimizer.fit(examples, FEATURES, len(languages))
    logits = np.array(
        [values @ weights[features] for features, values, _ in holdout], np.float64
    )
    temperature = fit_temperature(
        logits, np.array([example.label for example in holdout])
    )
    nonzero_features = np.flatnonzero(weights.any(axis=1))
    return LanguageModel(
        languages,
        idf,
        nonzero_features,
        weights[nonzero_features].astype(np.float64),
        temperature,
    )


def _compute_document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        doc_freqs = np.zeros(FEATURES, np.int64)
        for batch in arrays.split_batches_by_size(
            batches, max_bytes=FEATURE_BATCH_BYTES
        ):
            np.add.at(doc_freqs, _count_ngrams(batch["text"]).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    counts_df = spread(labelled_df.select("text")).mapInArrow(
        count_partition, "feature bigint, holders bigint"
    )
    totals = (
        counts_df.groupBy("feature").agg(F.sum("holders").alias("holders")).toArrow()
    )
    return np.bincount(
        *arrays.numbers(totals, "feature", "holders"), minlength=FEATURES
    )


def _sample_by_language(
    labelled_df: DataFrame, sizes: dict[str, int], max_rows: int
) -> DataFrame:
    """Sample the distinct texts with the smallest hashes per language, prefiltering to keep the shuffle small."""
    rows_per_language = max(max_rows // len(sizes), 1)
    fractions = create_map(
        *[
            lit(item)
            for language, size in sizes.items()
            for item in (language, 2 * rows_per_language / size)
        ]
    )
    sample_df = labelled_df.filter(
        F.abs(xxhash64("text") / 2.0**63) <= fractions[col("lang")]
    ).distinct()
    return top_n_per_group(
        sample_df, ["lang"], [xxhash64("text"), "text"], rows_per_language
    )


def _build_training_examples(
    sample_df: DataFrame, languages: tuple[str, ...], idf: np.ndarray
) -> list[Example]:
    """Vectorize the sample into training examples, in an order that does not depend on its partitioning."""

    def vectorize(batches: Batches) -> Batches:
        for batch in arrays.split_batches_by_size(
            batches, max_bytes=FEATURE_BATCH_BYTES
        ):
            features, values, offsets = _tf_idf(_count_ngrams(batch["text"]), idf)
            vectors = [
                arrays.to_list_array(flat, offsets)
                for flat in (features.view(np.int32), np.float32(values))
            ]
            yield pa.record_batch(
                [batch["lang"], batch["draw"], *vectors],
                ["lang", "draw", "features", "values"],
            )

    schema = "lang string, draw bigint, features array<int>, values array<float>"
    table = (
        sample_df.withColumn("draw", xxhash64("text"))
        .mapInArrow(vectorize, schema)
        .toArrow()
    )
    columns = (
        table["lang"].to_pylist(),
        table["draw"].to_pylist(),
        table["features"],
        table["values"],
    )
    return [
        Example(
            features.values.to_numpy(),
            values.values.to_numpy(),
            languages.index(language),
        )
        for language, _, features, values in sorted(
            zip(*columns), key=lambda row: row[:2]
        )
    ]


def _count_ngrams(texts: pa.Array) -> _NgramFeatures:
    """Count hashed n-grams over each full text, after case folding and collapsing runs of non-letters to one space."""
    padded_texts = [f" {text.casefold()} " for text in arrays.to_strings(texts)]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, padded_texts), np.int64)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[arrays.lengths_to_offsets(lengths)[:-1]] = True
    codes = (code_points * is_letter)[keep_mask]
    rows = np.repeat(np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths)[
        keep_mask
    ]

    keys, counts = _count_slice_ngrams(codes, rows, 0)
    for offset in range(SLICE_CHARACTERS, len(codes), SLICE_CHARACTERS):
        slice_keys, slice_counts = _count_slice_ngrams(codes, rows, offset)
        keys, inverse = np.unique(
            np.concatenate([keys, slice_keys]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, slice_counts]))
    return _NgramFeatures(
        keys & (FEATURES - 1),
        counts,
        np.searchsorted(keys >> FEATURE_BITS, np.arange(len(texts) + 1)),
    )


def _count_slice_ngrams(
    codes: np.ndarray, rows: np.ndarray, offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count n-grams starting in one slice by text and feature, skipping any that have no letter or span two texts."""
    codes, rows = (
        column[offset : offset + SLICE_CHARACTERS + LONGEST_GRAM - 1]
        for column in (codes, rows)
    )
    hashes = np.zeros(SLICE_CHARACTERS, np.uint32)
    keys = []
    for length in range(1, LONGEST_GRAM + 1):
        ends = slice(length - 1, length - 1 + SLICE_CHARACTERS)
        starts = slice(len(codes[ends]))
        hashes = (hashes[starts] ^ hashes[starts] >> 15 ^ codes[ends] + 1) * HASH_FACTOR
        is_valid = rows[starts] == rows[ends] if length > 1 else codes[ends] > 0
        keys.append((rows[starts] | hashes >> (32 - FEATURE_BITS))[is_valid])
    return np.unique(np.concatenate(keys), return_counts=True)


def _tf_idf(counts: _NgramFeatures, idf: np.ndarray) -> _NgramFeatures:
    """Compute TF-IDF weights with sublinear term frequency, L2-normalized per text."""
    values = (1 + np.log(counts.values)) * idf[counts.features]
    rows = arrays.offsets_to_parent_indices(counts.offsets)
    return counts._replace(values=values / np.sqrt(np.bincount(rows, values**2))[rows])
