"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram's vector is the product of its
letters' vectors, each rotated by its position, and a text's profile is the sum of its n-grams'
vectors. A language's prototype is the combined profile of all its training texts, and a text is
assigned the language whose prototype has the highest cosine similarity (Joshi, Halseth and Kanerva,
2016).

Profiles are fixed-size vectors of integer sums, so training shuffles only one vector per task and
language and gives the same result for any partitioning. Prediction needs no shuffle.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, floor, greatest, lit

from holdfast.llm.arrays import (
    byte_lengths,
    value_change_mask,
    iter_batch_slices,
    splitmix64,
)

UNDETERMINED_LANGUAGE = "und"

# Batch size limits for encoding within a task.
_MAX_BATCH_CHARS = 1 << 19
_MAX_BATCH_TEXTS = 256
_NGRAMS = 2048

_SEPARATOR_CODE = 0

# A threshold is half the 10th percentile score (in bins of 0.01) and needs a minimum sample size.
_THRESHOLD_RATIO = 0.5
_THRESHOLD_QUANTILE = 0.1
_SCORE_BINS = 100
_MIN_CALIBRATION_TEXTS = 5
_LENGTH_BUCKETS = 16


@dataclass(frozen=True)
class TextEncoder:
    """Encodes texts as profiles.

    Unrelated texts have a cosine similarity of about ``dimensions ** -0.5``.
    """

    dimensions: int = 2048
    ngram_length: int = 3
    seed: int = 0

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Hash each code point to a vector, so any script works without a stored alphabet."""
        seeds = splitmix64(code_points.astype(np.int64) + (self.seed << 21))
        hashes = splitmix64(
            seeds[:, None] + np.arange(-(-self.dimensions // 64), dtype=np.uint64)
        )
        bits = np.unpackbits(hashes.view(np.uint8), axis=1, count=self.dimensions)
        return bits.astype(np.int8) * 2 - 1

    def bundle(
        self, texts: Sequence[str], group_ids: Sequence[int], n_groups: int
    ) -> np.ndarray:
        """Return one profile per group, summed over the texts in that group.

        Case is ignored, and each run of non-letters collapses to one separator. Very long texts are
        encoded in chunks, with a separator between chunks.
        """
        chunks = [
            (group_id, f" {text[start : start + _MAX_BATCH_CHARS]} ")
            for group_id, text in zip(group_ids, texts, strict=True)
            for start in range(0, len(text), _MAX_BATCH_CHARS)
        ]
        profiles = np.zeros((n_groups, self.dimensions))
        for batch_slice in iter_batch_slices(
            [len(text) for _, text in chunks], _MAX_BATCH_CHARS, _MAX_BATCH_TEXTS
        ):
            chunk_groups, chunk_texts = zip(*chunks[batch_slice], strict=True)
            unique_groups, group_indices = np.unique(chunk_groups, return_inverse=True)
            profiles[unique_groups] += self._bundle_parts(
                chunk_texts, group_indices, len(unique_groups)
            )
        return profiles

    def _bundle_parts(
        self, texts: Sequence[str], group_indices: np.ndarray, n_groups: int
    ) -> np.ndarray:
        alphabet, letters, text_indices = _encode_characters(texts)
        n = self.ngram_length
        starts = np.flatnonzero(
            text_indices[: max(len(text_indices) - n + 1, 0)] == text_indices[n - 1 :]
        )
        shape = (len(alphabet),) * n
        codes = np.ravel_multi_index(
            [letters[starts + position] for position in range(n)], shape
        )
        encoded = pa.array(codes).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        ngram_groups = group_indices[text_indices[starts]]

        vectors = self.letter_vectors(alphabet)
        rotated = [np.roll(vectors, n - 1 - position, axis=1) for position in range(n)]
        profiles = np.zeros((n_groups, self.dimensions))
        for offset in range(0, len(encoded.dictionary), _NGRAMS):
            ngram_letters = np.unravel_index(
                encoded.dictionary[offset : offset + _NGRAMS].to_numpy(), shape
            )
            ngram_vectors = rotated[0][ngram_letters[0]]
            for position in range(1, n):
                ngram_vectors *= rotated[position][ngram_letters[position]]
            in_batch = (ngram_ids >= offset) & (ngram_ids < offset + _NGRAMS)
            flat_indices = ngram_groups[in_batch] * len(ngram_vectors) + (
                ngram_ids[in_batch] - offset
            )
            counts = np.bincount(
                flat_indices, minlength=n_groups * len(ngram_vectors)
            ).reshape(n_groups, -1)
            profiles += counts.astype(np.float32) @ ngram_vectors.astype(np.float32)
        return profiles


@dataclass(frozen=True)
class LanguageModel:
    """Per-language ``prototypes`` and, once calibrated, score thresholds (``floors``).

    Both arrays have one row per entry in ``languages``.
    """

    encoder: TextEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray
    floors: np.ndarray | None = None

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the language and score of each text; see :func:`identify_languages`."""
        if not self.languages:
            return [(UNDETERMINED_LANGUAGE, 0.0)] * len(texts)
        return self._nearest(
            texts, self.encoder.bundle(texts, range(len(texts)), len(texts))
        )

    def rate(self, texts: Sequence[str]) -> list[tuple[str, float, int, float]]:
        """Return each text's language, score, length bucket and the corresponding score threshold.

        Buckets are on a log2 scale. Repetition does not make a text more similar to its language,
        so length is the effective number of distinct n-grams: the squared total count divided by
        the sum of squared counts.
        """
        if not self.languages:
            return [(UNDETERMINED_LANGUAGE, 0.0, 0, 0.0)] * len(texts)
        profiles = self.encoder.bundle(texts, range(len(texts)), len(texts))
        n_letters = np.bincount(_encode_characters([f" {text}" for text in texts])[2])
        effective_lengths = n_letters**2 / np.maximum((profiles**2).mean(axis=1), 1)
        buckets = np.minimum(
            np.log2(1 + effective_lengths).astype(int), _LENGTH_BUCKETS - 1
        ).tolist()
        thresholds = (
            {}
            if self.floors is None
            else dict(zip(self.languages, self.floors, strict=True))
        )
        return [
            (
                language,
                score,
                bucket,
                thresholds[language][bucket] if language in thresholds else 0.0,
            )
            for (language, score), bucket in zip(
                self._nearest(texts, profiles), buckets, strict=True
            )
        ]

    def _nearest(
        self, texts: Sequence[str], profiles: np.ndarray
    ) -> list[tuple[str, float]]:
        similarities = _normalise_rows(profiles) @ _normalise_rows(self.prototypes).T
        scores = similarities.max(axis=1).clip(0, 1).round(12).tolist()
        return [
            (
                (self.languages[best_index], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED_LANGUAGE, 0.0)
            )
            for text, best_index, score in zip(
                texts, similarities.argmax(axis=1), scores, strict=True
            )
        ]


def fit_language_model(
    labelled_docs: DataFrame,
    encoder: TextEncoder = TextEncoder(),
    max_languages: int = 2000,
) -> LanguageModel:
    """Fit a prototype for each ``lang`` from the full ``text`` of all its rows.

    Rows with a null in either column are ignored, duplicate rows are counted separately, and a
    language whose texts contain no letters is dropped. Every task holds all prototypes in memory,
    so more than ``max_languages`` distinct labels raises ``ValueError``.
    """
    examples = labelled_docs.select("lang", "text").dropna()
    labels = labelled_docs.select("lang").dropna().distinct().limit(max_languages + 1)
    languages = sorted(row.lang for row in labels.collect())
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than max_languages={max_languages} values")
    language_to_index = {language: index for index, language in enumerate(languages)}

    def sum_partition_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(language_to_index), encoder.dimensions))
        for batch in batches:
            for batch_slice in iter_batch_slices(
                byte_lengths(batch["text"]), 8 * _MAX_BATCH_CHARS
            ):
                langs, texts = batch[batch_slice].to_pydict().values()
                sums += encoder.bundle(
                    texts,
                    [language_to_index[lang] for lang in langs],
                    len(language_to_index),
                )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": flat_indices, "total": sums.ravel()[flat_indices].astype(np.int64)}
        )

    partial_sums = examples.mapInArrow(sum_partition_profiles, "cell long, total long")
    flat_indices, totals = partial_sums.groupBy("cell").sum("total").toArrow().columns
    prototypes = np.zeros((len(languages), encoder.dimensions))
    prototypes.flat[flat_indices.to_numpy()] = totals.to_numpy()
    nonzero_rows = np.flatnonzero(prototypes.any(axis=1))
    return LanguageModel(
        encoder,
        tuple(languages[index] for index in nonzero_rows),
        prototypes[nonzero_rows],
    )


def calibrate_language_model(
    labelled_docs: DataFrame, model: LanguageModel
) -> LanguageModel:
    """Fit a minimum score threshold for each language and length bucket.

    Uses all rows whose ``lang`` the model predicts correctly. Thresholds never decrease with
    length. A bucket with too few texts inherits the threshold of the next shorter bucket, or 0 if
    there is none.
    """
    # Filtering on the UDF result would evaluate it again, in a second Python worker per task.
    counts = (
        labelled_docs.where(col("lang").isin(list(model.languages)))
        .select("lang", _score_languages(model).alias("rated"))
        .groupBy("lang", "rated.band", floor(col("rated.score") * _SCORE_BINS))
        .agg(expr("count_if(lang = rated.lang_pred)"))
    )
    histograms = np.zeros((len(model.languages), _LENGTH_BUCKETS, _SCORE_BINS + 1))
    for language, bucket, score_bin, count in counts.collect():
        histograms[model.languages.index(language), bucket, score_bin] = count
    cumulative_counts = histograms.cumsum(axis=2)
    n_texts = histograms.sum(axis=2)
    quantile_scores = (
        cumulative_counts < _THRESHOLD_QUANTILE * n_texts[..., None]
    ).sum(axis=2) / _SCORE_BINS
    thresholds = np.where(
        n_texts >= _MIN_CALIBRATION_TEXTS, _THRESHOLD_RATIO * quantile_scores, 0
    )
    return replace(model, floors=np.maximum.accumulate(thresholds, axis=1))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to that prototype clipped at 0.

    Only ``text`` is used, and it is never truncated. Ties are broken alphabetically by language.
    Null texts and texts without letters get ``und`` and a score of 0, as does every text if the
    model has no languages.
    """
    prediction = _predict_language(model)
    return docs.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.07,
) -> DataFrame:
    """Keep documents in ``languages`` (default: all the model's languages), adding no columns.

    Text in an unknown script scores near 0. The default ``min_score`` is three times the noise
    level of the default encoder, and low enough to keep texts of only a few words. Unknown
    languages in a known script score higher and are only filtered out by the thresholds from
    :func:`calibrate_language_model`.
    """
    prediction = _score_languages(model)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED_LANGUAGE
    }
    threshold = greatest(prediction.floor, lit(min_score))
    return docs.where(
        prediction.lang_pred.isin(sorted(allowed_languages))
        & (prediction.score >= threshold)
    )


def _score_languages(model: LanguageModel) -> Column:
    field_types = dict(
        lang_pred=pa.string(), score=pa.float64(), band=pa.int32(), floor=pa.float64()
    )

    @arrow_udf("lang_pred string, score double, band int, floor double")
    def score_texts(texts: pa.Array) -> pa.Array:
        results = [
            result
            for batch_slice in iter_batch_slices(
                byte_lengths(texts),
                _MAX_BATCH_CHARS - 2 * _MAX_BATCH_TEXTS,
                _MAX_BATCH_TEXTS,
            )
            for result in model.rate(texts[batch_slice].fill_null("").to_pylist())
        ]
        return pa.array(results, pa.struct(field_types))

    return score_texts("text")


def _predict_language(model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            prediction
            for batch_slice in iter_batch_slices(
                byte_lengths(texts),
                _MAX_BATCH_CHARS - 2 * _MAX_BATCH_TEXTS,
                _MAX_BATCH_TEXTS,
            )
            for prediction in model.predict(
                texts[batch_slice].fill_null("").to_pylist()
            )
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return predict("text")


def _encode_characters(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet of code points, and each character's alphabet index and text index."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    alphabet, alphabet_indices = np.unique(
        [_normalise_character(chr(code_point)) for code_point in unique_code_points],
        return_inverse=True,
    )
    lookup_table = np.zeros(unique_code_points[-1] + 1, np.int32)
    lookup_table[unique_code_points] = alphabet_indices
    letters = lookup_table[code_points]
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int16), [len(text) for text in texts]
    )
    keep_mask = (
        (letters != _SEPARATOR_CODE)
        | value_change_mask(letters)
        | value_change_mask(text_indices)
    )
    return alphabet, letters[keep_mask], text_indices[keep_mask]


def _normalise_character(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or else the separator code.

    Combining marks are kept because many scripts use them to write vowels.
    """
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SEPARATOR_CODE
    )


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
