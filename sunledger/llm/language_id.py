"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit, a binary naive Bayes classifier over hashed character
n-grams separates the languages with that bit set from the rest. The predicted language is the one
whose codeword is nearest to the classifiers' margins, which corrects a few bit errors. Decoding
uses the loss-weighted distance of Escalera et al., weighting each bit by its per-language accuracy.

The code length grows logarithmically with the number of languages. N-gram frequencies are summed
per bit in Spark, so the full language-by-n-gram matrix is never held on one machine.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from sunledger.llm.batches import (
    code_points,
    all_unicode_characters,
    flat_bytes,
    map_slices,
)
from sunledger.llm.frames import clean_text, unique_column_name, with_struct_fields
from sunledger.operators.joins import join_summary
from sunledger.workspace import materialise

UNDETERMINED = "und"

_LONGEST_NGRAM = 4
_HASH_BITS = 17
_NUM_HASH_BUCKETS = 1 << _HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NGRAM_BATCH_SIZE = 1 << 15
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 5
_CODE_BITS_PER_DOUBLING = 11
# Weight of the pooled n-gram frequencies that are mixed into each language's frequencies.
_SMOOTHING = 0.02
# Margins scale with the square root of the n-gram count, up to _FULL_MARGIN at _ENOUGH_NGRAMS.
_ENOUGH_NGRAMS, _FULL_MARGIN = 400, 6.0
# Smaller differences between the mean log-odds of two classes are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-7


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for few languages, else Hadamard.

    A long Hadamard code is reduced to the bits of the language index plus a random subset.
    """
    rows = np.arange(n_languages)[:, None]
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        bits = np.arange(1, 1 << max(n_languages - 1, 0)) >> rows & 1
    else:
        index_bits = (n_languages - 1).bit_length()
        masks = np.random.default_rng(0).permutation(np.arange(1, 1 << index_bits))
        masks = masks[np.argsort(np.bitwise_count(masks) > 1, kind="stable")]
        bits = (
            np.bitwise_count(
                rows & np.sort(masks[: _CODE_BITS_PER_DOUBLING * index_bits])
            )
            & 1
        )
    return np.where(bits, 1.0, -1.0)


def _build_letter_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or 0 for non-letters."""
    characters = all_unicode_characters()
    lowercase, _ = flat_bytes(pc.utf8_lower(characters))
    return code_points(lowercase.tobytes().decode()) * np.asarray(
        pc.utf8_is_alpha(characters)
    )


def _hash_ngrams(text: str, letters: np.ndarray) -> Iterator[np.ndarray]:
    """Yield hashed n-grams in bounded batches, collapsing each run of non-letters to one space."""
    codes = letters[code_points(f" {text} ")]
    codes = codes[np.append(True, (codes[1:] | codes[:-1]) != 0)] + np.uint32(1)
    if len(codes) == 1:
        return
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for length in range(_LONGEST_NGRAM):
        hashes = (hashes[:-1] + codes[length:]) * _HASH_MULTIPLIER
        for start in range(0, len(hashes), _NGRAM_BATCH_SIZE):
            yield hashes[start : start + _NGRAM_BATCH_SIZE] >> (32 - _HASH_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Per-bit classifiers and decoding weights. Model size depends only on the number of languages.

    ``ngram_weights`` has a column per bit, plus a final indicator column for *familiar* n-grams:
    those with above-chance frequency in at least one language. ``usually_familiar`` is the fraction
    of each language's training n-grams that are familiar.
    """

    languages: list[str]
    letters: np.ndarray
    codes: np.ndarray
    ngram_weights: np.ndarray
    bit_weights: np.ndarray
    usually_familiar: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's classifier margins, n-gram count and fraction of familiar n-grams."""
        sums = np.zeros((len(texts), self.ngram_weights.shape[1]))
        n_ngrams = np.zeros(len(texts))
        for row, text in enumerate(texts):
            for buckets in _hash_ngrams(text.as_py(), self.letters):
                sums[row] += np.ones(
                    len(buckets), np.float32
                ) @ self.ngram_weights.take(buckets, 0)
                n_ngrams[row] += len(buckets)
        means = sums / np.maximum(n_ngrams, 1)[:, None]
        scale = _FULL_MARGIN * np.sqrt(np.minimum(1, n_ngrams / _ENOUGH_NGRAMS))
        return means[:, :-1] * scale[:, None], n_ngrams, means[:, -1]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's normalised language scores, which decrease with codeword distance."""
        losses = [
            np.logaddexp(0, -margins * code) @ weights
            for code, weights in zip(self.codes, self.bit_weights, strict=True)
        ]
        distances = np.column_stack(losses)
        scores = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return scores / scores.sum(axis=1, keepdims=True)


def _sum_vectors_by_language(
    df: DataFrame, to_vector: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Sum the ``to_vector`` results per language and return ``language, cell, total``."""

    def emit_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                values = to_vector(batch.filter(pc.equal(batch["language"], language)))
                nonzero = np.flatnonzero(values)
                columns = [
                    pa.repeat(language, len(nonzero)),
                    nonzero,
                    values[nonzero].astype(np.float64),
                ]
                yield pa.record_batch(columns, ["language", "cell", "total"])

    partial_sums = df.mapInArrow(emit_cells, "language long, cell long, total double")
    return partial_sums.groupBy("language", "cell").agg(F.sum("total").alias("total"))


def _as_matrix(cells: DataFrame, n_languages: int, n_columns: int) -> np.ndarray:
    language, cell, total = (column.to_numpy() for column in cells.toArrow().columns)
    matrix = np.zeros((n_languages, n_columns))
    matrix[language, cell] = total
    return matrix


def _ngram_frequencies(sample: DataFrame, letters: np.ndarray) -> DataFrame:
    """Return the relative frequency (``share``) of each hash bucket (``cell``) per language."""

    def count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(_NUM_HASH_BUCKETS, np.int64)
        for text in batch["text"]:
            for buckets in _hash_ngrams(text.as_py(), letters):
                np.add.at(counts, buckets, 1)
        return counts

    freq = (col("total") / F.sum("total").over(Window.partitionBy("language"))).alias(
        "share"
    )
    return materialise(
        _sum_vectors_by_language(sample, count_ngrams).select("language", "cell", freq)
    )


def _fit_classifiers(
    model: LanguageModel, freqs: DataFrame, labels: DataFrame
) -> LanguageModel:
    """Fit log-odds per n-gram and bit, scaled so that the two classes average about +1 and -1.

    Unseen n-grams get zero weight. ``labels`` holds each language's codeword in ``bits``.
    """
    n_languages = len(model.languages)
    class_masks = model.codes.T > 0
    pos_sums = [
        F.sum(col("share") * col("bits")[bit]) for bit in range(len(class_masks))
    ]
    is_familiar = F.max("share") > 1 / _NUM_HASH_BUCKETS
    by_bucket = join_summary(
        freqs, labels.select("language", "bits"), ["language"]
    ).groupBy("cell")
    stats = by_bucket.agg(
        is_familiar, *[total.cast("float") for total in (F.sum("share"), *pos_sums)]
    )
    seen, is_familiar, total, *pos_sums = (
        column.to_numpy() for column in stats.toArrow().columns
    )

    weights = np.zeros((_NUM_HASH_BUCKETS, len(class_masks) + 1), np.float32)
    smoothing = _SMOOTHING * total / n_languages
    weights[seen, -1] = is_familiar
    for bit, (is_pos, pos_sum) in enumerate(zip(class_masks, pos_sums, strict=True)):
        neg_mean = np.maximum(total - pos_sum, 0) / (~is_pos).sum()
        weights[seen, bit] = np.log(
            (pos_sum / is_pos.sum() + smoothing) / (neg_mean + smoothing)
        )

    def average_weights(batch: pa.RecordBatch) -> np.ndarray:
        return batch["share"].to_numpy() @ weights[batch["cell"].to_numpy()]

    *mean_log_odds, coverage = _as_matrix(
        _sum_vectors_by_language(freqs, average_weights),
        n_languages,
        len(class_masks) + 1,
    ).T
    for bit, (is_pos, log_odds) in enumerate(
        zip(class_masks, mean_log_odds, strict=True)
    ):
        boundary = (log_odds[is_pos].min() + log_odds[~is_pos].max()) / 2
        scale = (log_odds[is_pos].mean() - log_odds[~is_pos].mean()) / 2
        weights[seen, bit] = (
            (weights[seen, bit] - boundary) / scale
            if scale > _ROUNDING_TOLERANCE
            else 0
        )
    return replace(
        model,
        ngram_weights=weights,
        usually_familiar=np.where(coverage > 0, coverage, 1),
    )


def train_language_model(
    labelled: DataFrame, docs_per_language: int = 4000
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, with any number of labels. Nulls are ignored.

    Each language is trained on the full texts of up to about ``docs_per_language`` documents,
    sampled by a hash of ``doc_id``; duplicate texts count once. If no row is labelled, the model
    has no languages.
    """
    labelled = labelled.filter(col("lang").isNotNull()).select("doc_id", "lang", "text")
    doc_counts = labelled.groupBy("lang").count().toArrow().sort_by("lang")
    codes = build_codewords(len(doc_counts))
    letters = _build_letter_table()
    names = doc_counts["lang"].to_pylist()
    default_weights = np.ones((_NUM_HASH_BUCKETS, 1), np.float32)
    model = LanguageModel(
        names, letters, codes, default_weights, np.ones_like(codes), np.ones(len(names))
    )
    if len(doc_counts) < 2:
        return model

    indexed = doc_counts.append_column("language", pa.array(range(len(doc_counts))))
    encoded = indexed.append_column("bits", pa.array(list((codes > 0).astype(np.int8))))
    labels = labelled.sparkSession.createDataFrame(encoded)
    selected = join_summary(labelled, labels.drop("bits"), ["lang"]).filter(
        pmod(xxhash64("doc_id"), col("count")) < docs_per_language
    )
    sample = materialise(
        selected.select("language", clean_text("text").alias("text")).distinct()
    )
    model = _fit_classifiers(model, _ngram_frequencies(sample, letters), labels)

    def count_votes(batch: pa.RecordBatch) -> np.ndarray:
        margins, _, _ = model.margins(batch["text"])
        return np.concatenate([(margins > 0).sum(axis=0), (margins < 0).sum(axis=0)])

    votes = _as_matrix(
        _sum_vectors_by_language(sample, count_votes), len(codes), 2 * codes.shape[1]
    )
    n_positive, n_negative = np.hsplit(votes, 2)
    accuracy = (np.where(codes > 0, n_positive, n_negative) + 1) / (
        n_positive + n_negative + 2
    )
    return replace(model, bit_weights=accuracy / accuracy.sum(axis=1, keepdims=True))


def _predict_language(model: LanguageModel, min_score_gap: float) -> Column:
    names = np.array([*model.languages, UNDETERMINED], object)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            margins, n_ngrams, coverage = model.margins(texts)
            # Pad with a column of zeros so that a single-language model still has a runner-up.
            scores = (
                np.pad(model.decode(margins), ((0, 0), (0, 1)))
                * (n_ngrams > 0)[:, None]
            )
            runner_up, score = np.sort(scores, axis=1)[:, -2:].T
            best = np.where(n_ngrams > 0, scores.argmax(axis=1), -1)
            ambiguous = (n_ngrams > 0) & (score - runner_up < min_score_gap)
            coverage = np.minimum(1, coverage / model.usually_familiar[best])
            yield pa.StructArray.from_arrays(
                [
                    pa.array(names[best], pa.string()),
                    *map(pa.array, (score, ambiguous, coverage)),
                ],
                ["lang_pred", "score", "ambiguous", "familiar"],
            )

    schema = (
        "struct<lang_pred: string, score: double, ambiguous: boolean, familiar: double>"
    )
    if not model.languages:
        return struct(*map(lit, (UNDETERMINED, 0.0, False, 0.0))).cast(schema)
    return map_slices(predict, clean_text("text"), schema)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.05
) -> DataFrame:
    """Add ``lang_pred, score, ambiguous, familiar``, computed only from the full ``text``.

    The score ranges from 0 to 1. A prediction is ambiguous if it exceeds the runner-up by less than
    ``min_score_gap``; ties go to the first label in sort order. ``familiar`` is the n-gram
    coverage: the fraction of the text's n-grams used by the trained languages, relative to the
    predicted language's baseline and capped at 1. A text that is null or has no letters is ``und``
    with score 0, as is every text if the model has no languages. Duplicate texts get identical
    results. Existing columns with these names are replaced, and empty input gives an empty result.
    """
    return with_struct_fields(docs, _predict_language(model, min_score_gap))


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score_gap: float = 0.05,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Drop rows whose text is null, has no letters, or matches none of the trained languages.

    An ambiguous prediction needs an n-gram coverage (``familiar``) of at least ``min_coverage``, so
    a text that fits several labels well is kept. An unambiguous one needs only half of that. A null
    ``lang`` is filled with the predicted label. A model with fewer than two languages cannot
    discriminate, so it drops only texts without letters. All columns and duplicate rows are
    preserved, and empty input gives an empty result.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    temp_name = unique_column_name(docs, "prediction")
    prediction = col(temp_name)
    # The explode blocks predicate pushdown, which would otherwise re-evaluate the prediction.
    scored = docs.withColumn(
        temp_name, explode(array(_predict_language(model, min_score_gap)))
    )
    threshold = when(prediction["ambiguous"], min_coverage).otherwise(min_coverage / 2)
    filtered = scored.filter(
        (prediction["score"] > 0) & (prediction["familiar"] >= threshold)
    )
    if "lang" in docs.columns:
        filtered = filtered.withColumn(
            "lang", coalesce("lang", prediction["lang_pred"])
        )
    return filtered.drop(temp_name)
