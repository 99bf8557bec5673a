"""Toxicity scoring using a weighted grammar and a lexicon learned from labels.

Each matched clause is independent evidence of toxicity (noisy-OR): the score is ``1 - exp(-evidence)``, where the
evidence is a baseline plus each clause's weight times the strength of its word. Learned words may also have benign
uses, which accumulate by chance in long texts, so each is discounted there according to its rate in clean text.
"""

from collections import Counter
from dataclasses import dataclass, field
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    left,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.functions.sql import to_column_map, to_aliased_columns
from holdfast.llm import batches as arrays
from holdfast.llm.batches import Batches
from holdfast.llm.key_filter import KeyFilter
from holdfast.llm.scratch import ScratchDirectory
from holdfast.llm.toxicity_grammar import (
    SUFFIX_WILDCARD,
    BUILT_IN_TOXIC_WORDS,
    ToxicityGrammar,
    tokens_of,
)
from holdfast.operators.frames import collect_at_most, spread
from holdfast.operators.joins import broadcast_if_small
from holdfast.sources.storage import checkpoint_table

MAX_LEARNED_WORDS = 20_000
MAX_FIT_ROWS = 200_000

# A word is classified as an insult if most distinct texts containing it are toxic and the G-test is significant.
MIN_TOXIC_SHARE = 0.6
MIN_G_STATISTIC = 15.0

# Individual inflections of an insult may be too rare to reach significance, so their prefixes are also tested.
STEM_LENGTHS = range(4, 11)

# Every insult has a prior strength, weighted as a pseudo-count of half a clause in a clean document. A learned word's
# prior grows with its toxic document count and reaches half of that strength at CONFIDENCE_MIDPOINT_COUNT.
PRIOR_STRENGTH = 1.5
PRIOR_CLAUSES = 0.5
CONFIDENCE_MIDPOINT_COUNT = 20
MAX_STRENGTH = 3.0
BASE_EVIDENCE = 0.01
MAX_BASE_EVIDENCE = 0.5
FIT_STEPS = 100

# A learned word's benign share is the fraction of its uses in one passage that are benign. In a text of n passages, its
# strength is divided by 1 + (n - 1) * min(benign_share * dilution, 1), using the dilution that best fits the labels.
PASSAGE_CHARACTERS = 1000
DILUTION_FACTORS = (0.0, 1.0, 4.0, 16.0, 64.0)

_WORD_COUNTS_SCHEMA = pa.schema(
    {"word": pa.string(), "toxic": pa.int64(), "clean": pa.int64()}
)
_WORD_CONTEXTS_SCHEMA = pa.schema(
    {"word": pa.string(), "after": pa.string(), "texts": pa.int64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """The strength of each insult and harm verb, and the baseline evidence for a document with no matches.

    ``chances`` holds the benign share of learned words also seen in clean texts. Only these are discounted by length.
    """

    strengths: dict[str, float]
    base_evidence: float
    dilution: float = 0.0
    chances: dict[str, float] = field(default_factory=dict)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, a ``score`` from 0 to 1 for its full ``text``, and the matched ``hits``.

        Null texts, empty texts and texts with no matched clause get the baseline score, which is below 0.5. Other
        columns are ignored. Rows are scored independently, even if their ids are null or duplicated. Empty input
        returns an empty result.
        """
        grammar = ToxicityGrammar.with_insults(self.strengths)

        def compute_evidence(clause_weights: Counter[str], text: str) -> float:
            return sum(
                self.strengths[word]
                * weight
                * _compute_dilution_weight(
                    len(text), self.chances.get(word, 0.0), self.dilution
                )
                for word, weight in clause_weights.items()
            )

        def score_batches(batches: Batches) -> Batches:
            for batch in arrays.split_batches_by_size(batches):
                texts = arrays.to_strings(batch["text"])
                matches = [grammar.matches(text) for text in texts]
                scores = -np.expm1(
                    -self.base_evidence
                    - np.fromiter(map(compute_evidence, matches, texts), np.float64)
                )
                hits = pa.array(
                    [sorted(doc_matches) for doc_matches in matches],
                    pa.list_(pa.string()),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": scores, "hits": hits}
                )

        texts = docs.select(col("doc_id").cast("bigint"), "text")
        return spread(texts).mapInArrow(
            score_batches, "doc_id bigint, score double, hits array<string>"
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_fit_rows: int = MAX_FIT_ROWS,
    max_learned_words: int = MAX_LEARNED_WORDS,
) -> ToxicityModel:
    """Fit a model on each document's ``text`` and its ``toxic`` label (0 or 1), joined on ``doc_id``.

    Rows are deduplicated by text and label. Insults and their stems are mined from all labelled texts. Strengths are
    fitted on the matched clauses of a hash-based sample of at most ``max_fit_rows`` texts. Other label values and null
    ids are ignored, and a document with both labels is treated as toxic. Without labels, the model contains only the
    built-in words.

    Every task holds the full lexicon, which is never truncated. Raises ``ValueError`` if the number of significant
    words, or of significant stems before nested ones are merged, exceeds ``max_learned_words``.
    """
    with ScratchDirectory(docs.sparkSession, "toxicity") as scratch:
        labelled = spread(_deduplicate_labelled_texts(docs, labels, scratch))
        n_total, n_toxic = labelled.agg(count("*"), count_if("is_toxic")).first()

        insults = (
            _learn_insults(labelled, n_toxic / n_total, max_learned_words)
            if 0 < n_toxic < n_total
            else ()
        )
        sample_key = pmod("digest", lit(max(n_total, 1)))
        matched = _match_clauses(
            labelled.where(sample_key < max_fit_rows),
            ToxicityGrammar.with_insults(insults),
        )
        sample = matched.orderBy(sample_key, "digest").limit(max_fit_rows).toArrow()
    return max(
        (_fit_strengths(sample, dilution) for dilution in DILUTION_FACTORS),
        key=itemgetter(1),
    )[0]


def _deduplicate_labelled_texts(
    docs: DataFrame, labels: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return the distinct (``text``, ``is_toxic``) pairs, each with its ``digest``.

    Only texts with a possibly duplicated digest are shuffled. Each task deduplicates locally before the shuffle.
    """
    doc_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(expr("max(toxic) = 1 AS is_toxic"))
    )
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    labelled = texts.join(
        broadcast_if_small(checkpoint_table(doc_labels)), "doc_id"
    ).select("text", "is_toxic")
    hashed = scratch.store(labelled.withColumn("digest", xxhash64("text", "is_toxic")))
    duplicates = KeyFilter(
        hashed.groupBy("digest").count().where("count > 1"), "digest"
    )
    return duplicates.absent(hashed, "digest").union(
        scratch.store(duplicates.possible(hashed, "digest").distinct())
    )


def _learn_insults(labelled: DataFrame, toxic_share: float, limit: int) -> list[str]:
    """Return significant stems and the significant words they do not cover. Among nested stems, keep the top-ranked."""
    word_stats, stem_stats = _compute_candidate_stats(labelled, toxic_share)
    stems, prefixes = set(), set()
    for stem in _select_top_words(stem_stats, toxic_share, limit):
        if stem not in prefixes and stems.isdisjoint(_get_stems(stem)):
            stems.add(stem)
            prefixes |= _get_stems(stem)
    words = [
        word
        for word in _select_top_words(word_stats, toxic_share, limit)
        if stems.isdisjoint(_get_stems(word))
    ]
    return words + [stem + SUFFIX_WILDCARD for stem in sorted(stems)]


def _get_stems(word: str) -> set[str]:
    return {word[:length] for length in STEM_LENGTHS}


def _compute_candidate_stats(
    labelled: DataFrame, toxic_share: float
) -> tuple[DataFrame, DataFrame]:
    """Compute exact statistics for the words and stems that could be significant.

    Most are pruned by an upper bound that assumes a distinct context in every toxic text and, for stems, ignores word
    forms found only in clean texts. The pruned candidates' contexts and clean-only forms are never shuffled.
    """
    counts = checkpoint_table(_count_words_by_label(labelled))
    upper_bounds = counts.where("toxic > 0").withColumns(
        to_column_map(contexts="toxic", varied="toxic")
    )
    stem_filter = KeyFilter(
        _filter_significant_words(_compute_stem_stats(upper_bounds), toxic_share),
        "word",
    )
    forms = stem_filter.possible(_explode_stems(counts), "stem").select(counts.columns)
    words = checkpoint_table(
        _filter_significant_words(upper_bounds, toxic_share)
        .select(counts.columns)
        .union(forms)
    )
    word_stats = checkpoint_table(_compute_word_stats(labelled, words))
    return word_stats, stem_filter.possible(_compute_stem_stats(word_stats), "word")


def _count_words_by_label(labelled: DataFrame) -> DataFrame:
    """Compute each word's document frequency in ``toxic`` and ``clean`` texts."""

    def count_words(batches: Batches) -> Batches:
        for batch in arrays.split_batches_by_size(
            batches, max_bytes=4 * arrays.MAX_BATCH_BYTES
        ):
            clean, toxic = Counter(), Counter()
            for text, is_toxic in zip(
                arrays.to_strings(batch["text"]), batch["is_toxic"].to_pylist()
            ):
                (toxic if is_toxic else clean).update(set(tokens_of(text)))
            rows = [(word, 0, n) for word, n in clean.items()] + [
                (word, n, 0) for word, n in toxic.items()
            ]
            yield arrays.rows_to_batch(rows, _WORD_COUNTS_SCHEMA)

    partial_counts = labelled.mapInArrow(
        count_words, from_arrow_schema(_WORD_COUNTS_SCHEMA)
    )
    return partial_counts.groupBy("word").agg(
        *to_aliased_columns(toxic="sum(toxic)", clean="sum(clean)")
    )


def _compute_word_stats(labelled: DataFrame, words: DataFrame) -> DataFrame:
    """Return one row per word in ``words``, with its counts and its context diversity in toxic texts.

    A word's context is the preceding word, which near-duplicates share. ``contexts`` counts its distinct contexts in
    toxic texts, and ``varied`` counts those texts, treating all that share the most common context as one.
    """

    def count_contexts(batches: Batches) -> Batches:
        for batch in arrays.split_batches_by_size(batches):
            pair_counts = Counter()
            for tokens in map(tokens_of, arrays.to_strings(batch["text"])):
                pair_counts.update(dict(zip(tokens, ["", *tokens])).items())
            yield arrays.rows_to_batch(
                [(*pair, n) for pair, n in pair_counts.items()], _WORD_CONTEXTS_SCHEMA
            )

    partial_counts = labelled.where("is_toxic").mapInArrow(
        count_contexts, from_arrow_schema(_WORD_CONTEXTS_SCHEMA)
    )
    candidate_counts = KeyFilter(words.where("toxic > 0"), "word").possible(
        partial_counts, "word"
    )
    by_context = candidate_counts.groupBy("word", "after").agg(
        *to_aliased_columns(texts="sum(texts)")
    )
    varied_expr = "coalesce(sum(texts) - max(texts) + 1, 0)"
    agg_exprs = to_aliased_columns(
        toxic="max(toxic)",
        clean="max(clean)",
        contexts="count(texts)",
        varied=varied_expr,
    )
    word_stats = (
        words.unionByName(by_context, allowMissingColumns=True)
        .groupBy("word")
        .agg(*agg_exprs)
    )
    # Words with null counts are false positives from the key filter.
    return word_stats.where("toxic IS NOT NULL")


def _explode_stems(words: DataFrame) -> DataFrame:
    """Explode each word into one row per ``stem``."""
    exploded = words.withColumn("letters", explode(lit(list(STEM_LENGTHS)))).where(
        "letters <= length(word)"
    )
    return exploded.withColumn("stem", left("word", "letters"))


def _compute_stem_stats(word_stats: DataFrame) -> DataFrame:
    """Aggregate word statistics by stem. Toxic counts exclude the top form, so one insult cannot qualify a stem."""
    sums_excluding_max = {
        column: f"sum({column}) - max({column})"
        for column in ("toxic", "contexts", "varied")
    }
    return (
        _explode_stems(word_stats)
        .groupBy(col("stem").alias("word"))
        .agg(*to_aliased_columns(**sums_excluding_max, clean="sum(clean)"))
    )


def _select_top_words(
    word_stats: DataFrame, toxic_share: float, limit: int
) -> list[str]:
    """Collect the significant words in descending order of G statistic, breaking ties by longest word."""
    ranked = (
        _filter_significant_words(word_stats, toxic_share)
        .select("word", "g")
        .orderBy(desc("g"), F.length("word").desc(), "word")
    )
    return [
        row.word
        for row in collect_at_most(
            ranked, limit, "telling words or stems; raise max_learned_words"
        )
    ]


def _filter_significant_words(word_stats: DataFrame, toxic_share: float) -> DataFrame:
    """Keep the words whose ``toxic`` and ``clean`` counts pass the significance test, and add the statistic ``g``.

    The G-test uses ``varied`` as the toxic count and scales both classes down to one observation per context. This
    keeps near-duplicate toxic texts from inflating a word's statistic, and more texts of the same kind never lower it.
    """

    def build_g_term(observed: str, share: float) -> str:
        return f"if({observed} > 0, 2 * {observed} * ln({observed} / ((varied + clean) * {share}D)), 0)"

    g_expr = f"({build_g_term('varied', toxic_share)} + {build_g_term('clean', 1 - toxic_share)}) * try_divide(contexts, varied)"
    return (
        word_stats.where(
            f"toxic > {MIN_TOXIC_SHARE}D * (toxic + clean) AND varied > {toxic_share}D * (varied + clean)"
        )
        .withColumns(to_column_map(g=g_expr))
        .where(col("g") >= MIN_G_STATISTIC)
    )


def _match_clauses(labelled: DataFrame, grammar: ToxicityGrammar) -> DataFrame:
    def match_batches(batches: Batches) -> Batches:
        for batch in arrays.split_batches_by_size(batches):
            matches = [
                grammar.matches(text) for text in arrays.to_strings(batch["text"])
            ]
            words = pa.array(
                [list(doc_matches) for doc_matches in matches], pa.list_(pa.string())
            )
            weights = pa.array(
                [list(doc_matches.values()) for doc_matches in matches],
                pa.list_(pa.float64()),
            )
            yield batch.drop_columns("text").append_column(
                "words", words
            ).append_column("weights", weights)

    schema = "digest bigint, is_toxic boolean, characters int, words array<string>, weights array<double>"
    with_lengths = labelled.selectExpr(
        "digest", "is_toxic", "coalesce(length(text), 0) AS characters", "text"
    )
    return with_lengths.mapInArrow(match_batches, schema)


def _compute_dilution_weight(
    length: int | np.ndarray, benign_share: float | np.ndarray, dilution: float
) -> np.ndarray:
    """Return the multiplier applied to a word's strength in a text of ``length`` characters."""
    return 1 / (
        1
        + np.maximum(length / PASSAGE_CHARACTERS - 1, 0.0)
        * np.minimum(benign_share * dilution, 1.0)
    )


def _fit_strengths(sample: pa.Table, dilution: float) -> tuple[ToxicityModel, float]:
    """Fit maximum a posteriori strengths by iterating until each word's toxic and clean gradient terms balance.

    A toxic document's gradient shrinks as its evidence grows. Returns the model and the log-likelihood of the labels.
    """
    dict_encoded = sample["words"].combine_chunks().flatten().dictionary_encode()
    vocabulary = dict_encoded.dictionary.to_pylist()
    word_ids = dict_encoded.indices.to_numpy()
    weights, offsets = arrays.flatten_lists(sample["weights"].combine_chunks())
    row_indices = arrays.offsets_to_parent_indices(offsets)
    is_toxic = sample["is_toxic"].to_numpy()
    is_built_in = np.array(
        [word in BUILT_IN_TOXIC_WORDS for word in vocabulary], dtype=bool
    )
    text_lengths = sample["characters"].to_numpy()
    toxic_counts = np.bincount(word_ids, is_toxic[row_indices], len(vocabulary))

    # Benign uses are modelled as a rate per passage, and toxic uses as a rate per text.
    clean_passages = max(text_lengths[~is_toxic].sum(), 1) / PASSAGE_CHARACTERS
    benign_rates = (
        np.bincount(word_ids, weights * ~is_toxic[row_indices], len(vocabulary))
        / clean_passages
    )
    benign_shares = np.where(
        is_built_in, 0.0, benign_rates / (benign_rates + toxic_counts / len(is_toxic))
    )
    weights = weights * _compute_dilution_weight(
        text_lengths[row_indices], benign_shares[word_ids], dilution
    )

    clean_terms = np.bincount(
        word_ids, weights * ~is_toxic[row_indices], len(vocabulary)
    )
    priors = PRIOR_STRENGTH * np.where(
        is_built_in, 1, toxic_counts / (toxic_counts + CONFIDENCE_MIDPOINT_COUNT)
    )
    strengths, base = priors, BASE_EVIDENCE
    for _ in range(FIT_STEPS):
        evidence = base + np.bincount(
            row_indices, weights * strengths[word_ids], len(is_toxic)
        )
        gradient = is_toxic * np.exp(-evidence) / -np.expm1(-evidence)
        toxic_terms = strengths * np.bincount(
            word_ids, weights * gradient[row_indices], len(vocabulary)
        )
        target_strengths = (toxic_terms + priors * PRIOR_CLAUSES) / (
            clean_terms + PRIOR_CLAUSES
        )
        strengths = np.minimum(np.sqrt(strengths * target_strengths), MAX_STRENGTH)
        base = min(
            np.sqrt(
                base * (base * gradient.sum() + BASE_EVIDENCE) / ((~is_toxic).sum() + 1)
            ),
            MAX_BASE_EVIDENCE,
        )

    strength_by_word = dict.fromkeys(BUILT_IN_TOXIC_WORDS, PRIOR_STRENGTH) | dict(
        zip(vocabulary, strengths.tolist())
    )
    benign_share_by_word = {
        word: share for word, share in zip(vocabulary, benign_shares.tolist()) if share
    }
    log_likelihood = np.where(is_toxic, np.log(-np.expm1(-evidence)), -evidence).sum()
    return ToxicityModel(
        strength_by_word, float(base), dilution, benign_share_by_word
    ), float(log_likelihood)
