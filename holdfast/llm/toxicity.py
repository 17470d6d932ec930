"""Toxicity severity scoring with cumulative-link ordinal regression on sparse word features.

The model is ``P(grade > k) = sigmoid(w . x - threshold[k])`` with increasing thresholds. All grades
share the weights ``w``, so rare severe grades benefit from mild examples and the cumulative
probabilities are always monotonic.

A text's terms are its lower-cased words and their prefixes, which match inflected forms. The
features are ``ln(1 + count)`` of all terms, regularised with an adaptive elastic net. The *markers*
are the terms left with a non-zero weight; their number is not capped.

Training alternates between optimising over a working set of terms and a Spark pass that computes
the gradient for every term across all examples. It stops when no other term can reduce the
regularised loss, so it reaches the optimum over all terms without holding the full vocabulary in
memory. Scoring needs no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    desc,
    exp,
    greatest,
    lit,
    log,
    log1p,
    when,
    xxhash64,
)

from holdfast.llm.arrays import (
    byte_lengths,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
)
from holdfast.llm.descent import minimise_owlqn, l1_pseudo_gradient
from holdfast.llm.scratch import materialise
from holdfast.runtime import nested_literal

STEM_LENGTHS = (3, 4, 5, 6, 7)

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_TEXT_BATCH_BYTES = 2 << 20
_GRADIENT_TOLERANCE = 1e-6
_THRESHOLD_PENALTY = 1e-3
_MIN_SCALE = 0.02
_MAX_OPTIMISER_RUNS = 500

# These two settings affect convergence speed but not the optimum.
_TERMS_PER_PASS = 4096
_EVALUATIONS_PER_RUN = 80


@dataclass(frozen=True)
class SeverityTrainingConfig:
    """Sampling and regularisation settings for training.

    Training uses a seeded sample of at most ``max_examples`` labelled rows. ``sparsity`` and
    ``penalty`` are the L1 and L2 coefficients on the summed loss. Both apply to a weight divided by
    its term's *scale*: the absolute log ratio of the term's rates in toxic and clean texts,
    smoothed with a pseudo-count of ``prior_texts`` average texts. A rare insult is therefore
    penalised less than common words.
    """

    max_examples: int = 50_000
    sparsity: float = 0.3
    penalty: float = 0.1
    prior_texts: float = 10.0
    seed: int = 0


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model with one weight per marker and one threshold per pair of adjacent grades."""

    markers: tuple[str, ...]
    weights: tuple[float, ...]
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    training: SeverityTrainingConfig = SeverityTrainingConfig(),
) -> SeverityModel:
    """Fit a model to ``labels`` with a ``doc_id`` and an integer ``grade``, where 0 means clean.

    Labels with a null or no matching document are ignored, and duplicate ids use the highest grade.
    If there is only one distinct grade, the model always predicts it; with no labels it predicts 0.
    """
    return _fit_model(_build_training_examples(docs, labels, training), training)


def fit_severity_model_from_flags(
    docs: DataFrame,
    flags: DataFrame,
    grade_from: Sequence[int] = (4, 10),
    training: SeverityTrainingConfig = SeverityTrainingConfig(),
) -> SeverityModel:
    """Fit a model like :func:`fit_severity_model`, from a binary ``toxic`` label per ``doc_id``.

    A toxic text gets grade 1, plus one for each cutoff in ``grade_from`` that its offensive word
    count reaches. A word is offensive if it alone doubles the odds in an initial fit to the flags.
    """
    examples = _build_training_examples(
        docs, flags.select("doc_id", col("toxic").alias("grade")), training
    )
    with_counts = examples.withColumn(
        "n_words", _count_offensive_words(_fit_model(examples, training))
    )
    grade = sum(
        ((col("n_words") >= cutoff).cast("int") for cutoff in grade_from), lit(1)
    )
    graded = with_counts.select(
        "text", when(col("grade") > 0, grade).otherwise(0).alias("grade")
    )
    return _fit_model(materialise(graded), training)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``expected_severity``, the median ``grade``, ``toxic_probability`` and ``toxic``.

    The last two refer to any grade above 0. Texts are not truncated, and a null or empty text
    scores the same as any text without markers. Rows are scored independently.
    """
    weights = nested_literal(model.weights, "array<double>")
    margin = aggregate(
        _count_markers(model.markers),
        lit(0.0),
        lambda acc, entry: acc + weights[entry.marker] * log1p(entry.n),
    )
    # Store the margin temporarily in an output column to avoid overwriting any other column.
    exceedance_probs = [
        1 / (1 + exp(threshold - col("expected_severity")))
        for threshold in model.thresholds
    ]
    grade_steps = list(
        zip(
            [lit(1.0), *exceedance_probs],
            np.diff(model.grades, prepend=0).tolist(),
            strict=True,
        )
    )
    toxic_probs = [
        prob
        for (prob, _), grade in zip(grade_steps, model.grades, strict=True)
        if grade > 0
    ]
    toxic_probability = toxic_probs[0] if toxic_probs else lit(0.0)
    return docs.withColumn("expected_severity", margin).withColumns(
        {
            "expected_severity": sum(
                prob * increment for prob, increment in grade_steps
            ),
            "grade": sum(
                (prob > 0.5).cast("int") * increment for prob, increment in grade_steps
            ),
            "toxic_probability": toxic_probability,
            "toxic": toxic_probability > 0.5,
        }
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, training: SeverityTrainingConfig
) -> DataFrame:
    grades = labels.select("doc_id", col("grade").cast("int")).dropna()
    sample = _sample_rows(
        grades.groupBy("doc_id").agg(F.max("grade").alias("grade")), training, "doc_id"
    )
    examples = materialise(
        docs.select("doc_id", "text").join(broadcast(materialise(sample)), "doc_id")
    )
    # Duplicate doc_ids can fan out the join, so reapply the sample limit.
    if examples.count() > training.max_examples:
        examples = materialise(_sample_rows(examples, training, "doc_id", "text"))
    return examples.select("text", "grade")


def _sample_rows(
    df: DataFrame, training: SeverityTrainingConfig, *by: str
) -> DataFrame:
    return df.orderBy(xxhash64(lit(training.seed), *by)).limit(training.max_examples)


def _fit_model(examples: DataFrame, training: SeverityTrainingConfig) -> SeverityModel:
    grade_counts = dict(sorted(examples.groupBy("grade").count().collect()))
    if len(grade_counts) < 2:
        return SeverityModel((), (), tuple(grade_counts) or (0,), ())
    cdf = np.cumsum(list(grade_counts.values()))[:-1] / sum(grade_counts.values())
    model = SeverityModel(
        (), (), tuple(grade_counts), tuple(np.log(cdf / (1 - cdf)).tolist())
    )
    scales: dict[str, float] = {}
    while True:
        # Also include terms somewhat below the L1 threshold, to reduce the number of passes.
        candidates = (
            _compute_term_gradients(examples, model, float(cdf[0]), training)
            .where(col("pull") > training.sparsity / 3)
            .orderBy(desc("pull"), "term")
            .limit(_TERMS_PER_PASS + len(scales))
            .collect()
        )
        if all(
            row.term in scales or row.pull <= training.sparsity for row in candidates
        ):
            return model
        new_terms = [
            (row.term, row.scale) for row in candidates if row.term not in scales
        ]
        scales.update(new_terms[: max(_TERMS_PER_PASS, len(model.markers))])
        model = _fit_term_weights(examples, scales, model, training)


def _compute_term_gradients(
    examples: DataFrame,
    model: SeverityModel,
    clean_fraction: float,
    training: SeverityTrainingConfig,
) -> DataFrame:
    """Return each ``term`` with its ``scale`` and scaled absolute loss gradient (``pull``)."""

    def aggregate_term_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        markers = pa.array(model.markers, pa.string())
        weights = np.append(model.weights, 0)
        # Consume all input first. A worker that writes a lot of output while a lot of input is
        # still pending can deadlock on its socket.
        for batch in list(batches):
            for rows in iter_batch_slices(
                byte_lengths(batch["text"]), _TEXT_BATCH_BYTES
            ):
                levels = np.searchsorted(model.grades, batch["grade"][rows].to_numpy())
                text_indices, word_indices, vocabulary = _tokenise(batch["text"][rows])
                terms = pa.concat_arrays(
                    list(_iter_terms(vocabulary))
                ).dictionary_encode()
                terms_by_word = (
                    terms.indices.fill_null(-1)
                    .to_numpy()
                    .reshape(-1, len(vocabulary))
                    .T
                )
                example_idx, term_idx, counts = _count_text_term_pairs(
                    text_indices, terms_by_word[word_indices]
                )
                values = np.log1p(counts)
                term_weights = weights[
                    pc.index_in(terms.dictionary, markers).fill_null(-1).to_numpy()
                ]
                margin = np.bincount(
                    example_idx, term_weights[term_idx] * values, len(levels)
                )
                _, grad_upper, grad_lower = _compute_ordinal_losses(
                    margin, levels, model.thresholds
                )
                columns = {
                    "term": terms.dictionary,
                    "texts": np.bincount(term_idx),
                    "toxic": np.bincount(term_idx, (levels > 0)[example_idx]).astype(
                        np.int64
                    ),
                    "slope": np.bincount(
                        term_idx, -(grad_upper + grad_lower)[example_idx] * values
                    ).astype(float),
                }
                yield pa.record_batch(columns)

    n_toxic = F.sum("toxic")
    n_clean = F.sum("texts") - F.sum("toxic")
    prior = training.prior_texts
    lift = (n_toxic / (1 - clean_fraction) + prior) / (n_clean / clean_fraction + prior)
    scale = greatest(F.abs(log(lift)), lit(_MIN_SCALE))
    return (
        examples.mapInArrow(
            aggregate_term_stats, "term string, texts long, toxic long, slope double"
        )
        .groupBy("term")
        .agg(scale.alias("scale"), (scale * F.abs(F.sum("slope"))).alias("pull"))
    )


def _count_text_term_pairs(
    text_indices: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index, term index and count of each distinct (text, term) pair.

    ``terms`` has one row of term indices per word, where -1 means no term.
    """
    pairs = (text_indices.astype(np.int64)[:, None] << 32 | terms)[terms >= 0]
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts.astype(np.int32)


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's text index and vocabulary index, along with the vocabulary.

    Splitting on whitespace is fast and runs first, so the regex only runs on distinct chunks.
    """
    chunks = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    encoded = chunks.flatten().dictionary_encode()
    words = pc.split_pattern_regex(encoded.dictionary, _NON_WORD_PATTERN)
    chunk_indices = encoded.indices.to_numpy()
    n_words = words.value_lengths().to_numpy()[chunk_indices]
    text_indices = np.repeat(chunks.value_parent_indices().to_numpy(), n_words)
    return (
        text_indices,
        concat_ranges(words.offsets.to_numpy()[chunk_indices], n_words),
        words.flatten(),
    )


def _iter_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length (e.g. ``idio-``); null where too short."""
    lengths = pc.utf8_length(words)
    yield pc.if_else(pc.greater(lengths, 0), words, None)
    for n in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, n), "", "-"
        )
        yield pc.if_else(pc.greater_equal(lengths, n), stems, None)


def _lookup_marker_indices(words: pa.Array, markers: Sequence[str]) -> np.ndarray:
    """Return one row per word with the index of each of its terms in ``markers``, or -1."""
    marker_array = pa.array(markers, pa.string())
    return np.stack(
        [
            pc.index_in(terms, marker_array).fill_null(-1)
            for terms in _iter_terms(words)
        ],
        1,
    )


def _count_markers(markers: Sequence[str]) -> Column:
    """Return a ``found`` column with the index and count of each marker present in the text."""

    def count_batch(texts: pa.Array) -> pa.Array:
        text_indices, word_indices, vocabulary = _tokenise(texts)
        markers_by_word = _lookup_marker_indices(vocabulary, markers)
        matched = np.flatnonzero((markers_by_word >= 0).any(axis=1)[word_indices])
        row_idx, marker_idx, counts = _count_text_term_pairs(
            text_indices[matched], markers_by_word[word_indices[matched]]
        )
        offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(texts))).astype(
            np.int32
        )
        entries = pa.StructArray.from_arrays([marker_idx, counts], ["marker", "n"])
        return pa.ListArray.from_arrays(offsets, entries)

    @arrow_udf("array<struct<marker int, n int>>")
    def count_markers(texts: pa.Array) -> pa.Array:
        slices = iter_batch_slices(byte_lengths(texts), _TEXT_BATCH_BYTES)
        return pa.concat_arrays([count_batch(texts[rows]) for rows in slices])

    return count_markers("text").alias("found")


def _count_offensive_words(model: SeverityModel) -> Column:
    """Count the words in the text whose term weights sum to at least 1."""

    def count_batch(texts: pa.Array) -> np.ndarray:
        text_indices, word_indices, vocabulary = _tokenise(texts)
        weights = np.append(model.weights, 0)[
            _lookup_marker_indices(vocabulary, model.markers)
        ]
        return np.bincount(
            text_indices[(weights.sum(axis=1) >= 1)[word_indices]], minlength=len(texts)
        )

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        slices = iter_batch_slices(byte_lengths(texts), _TEXT_BATCH_BYTES)
        return pa.array(np.concatenate([count_batch(texts[rows]) for rows in slices]))

    return count_words("text")


def _compute_ordinal_losses(
    margin: np.ndarray, levels: np.ndarray, thresholds: Sequence[float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each example's loss and its gradients w.r.t. its upper and lower thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    upper = bounds[levels + 1] - margin
    lower = bounds[levels] - margin
    # Factor sigmoid(upper) - sigmoid(lower) into a product for numerical stability.
    upper_loss = np.logaddexp(0, -upper)
    lower_loss = np.logaddexp(0, lower)
    gap = lower - upper
    loss = upper_loss + lower_loss - np.log(-np.expm1(gap))
    grad_gap = np.exp(gap) / -np.expm1(gap)
    return loss, np.expm1(-upper_loss) - grad_gap, grad_gap - np.expm1(-lower_loss)


def _fit_term_weights(
    examples: DataFrame,
    scales: Mapping[str, float],
    initial_model: SeverityModel,
    training: SeverityTrainingConfig,
) -> SeverityModel:
    """Fit the model with non-zero weights restricted to the working set of terms in ``scales``."""
    terms = tuple(scales)
    term_scales = np.array(list(scales.values()))
    table = examples.select("grade", _count_markers(terms)).toArrow()
    levels = np.searchsorted(initial_model.grades, table["grade"].to_numpy())
    term_counts = table["found"].combine_chunks()
    example_idx = term_counts.value_parent_indices().to_numpy()
    term_idx, values = (
        np.asarray(field, np.int64) for field in term_counts.flatten().flatten()
    )
    values = np.log1p(values)
    n_thresholds = len(initial_model.thresholds)
    l1 = np.append(training.sparsity / term_scales, np.zeros(n_thresholds))
    l2 = np.append(
        training.penalty / term_scales**2, np.full(n_thresholds, _THRESHOLD_PENALTY)
    )
    initial_weights = dict(
        zip(initial_model.markers, initial_model.weights, strict=True)
    )
    gaps = np.diff(initial_model.thresholds)
    threshold_params = [initial_model.thresholds[0], *(gaps + np.log(-np.expm1(-gaps)))]
    initial_params = np.array(
        [*(initial_weights.get(term, 0) for term in terms), *threshold_params]
    )
    problem = _Problem(levels, example_idx, term_idx, values, l1, l2, len(terms))
    weights, increments = problem.split(problem.solve(initial_params))
    return SeverityModel(
        tuple(terms[i] for i in np.flatnonzero(weights)),
        tuple(weights[weights != 0].tolist()),
        initial_model.grades,
        tuple(np.cumsum(increments).tolist()),
    )


@dataclass(frozen=True)
class _Problem:
    """An elastic-net ordinal regression problem.

    Holds each example's ``level``, the sparse feature matrix in COO format (``example``, ``term``,
    ``value``), and the per-parameter ``l1`` and ``l2`` penalties.
    """

    level: np.ndarray
    example: np.ndarray
    term: np.ndarray
    value: np.ndarray
    l1: np.ndarray
    l2: np.ndarray
    n_terms: int

    def solve(self, initial_params: np.ndarray) -> np.ndarray:
        """Minimise the loss with short OWL-QN runs on the active set. Raise on non-convergence."""
        params = initial_params.copy()
        tolerance = _GRADIENT_TOLERANCE * len(self.level)
        for _ in range(_MAX_OPTIMISER_RUNS):
            pseudo_gradient = l1_pseudo_gradient(
                params, self._objective(params)[1], self.l1
            )
            if np.abs(pseudo_gradient).max() <= tolerance:
                return params
            is_active = (
                (params != 0)
                | (pseudo_gradient != 0)
                | (np.arange(len(params)) >= self.n_terms)
            )
            params[is_active] = self._only(is_active)._descend(
                params[is_active], tolerance
            )
        raise ArithmeticError(
            f"the fit did not converge in {_MAX_OPTIMISER_RUNS} descents"
        )

    def split(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split ``params`` into term weights and threshold increments.

        The increments are the first threshold followed by the gaps, which softplus keeps positive.
        """
        weights, first_threshold, raw_gaps = np.split(
            params, [self.n_terms, self.n_terms + 1]
        )
        return weights, np.concatenate([first_threshold, np.logaddexp(0, raw_gaps)])

    def _only(self, is_active: np.ndarray) -> "_Problem":
        entry_mask = is_active[self.term]
        new_indices = np.cumsum(is_active) - 1
        matrix = (
            self.example[entry_mask],
            new_indices[self.term[entry_mask]],
            self.value[entry_mask],
        )
        n_terms = np.count_nonzero(is_active[: self.n_terms])
        return _Problem(
            self.level, *matrix, self.l1[is_active], self.l2[is_active], n_terms
        )

    def _margin(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.example, weights[self.term] * self.value, len(self.level)
        )

    def _objective(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, increments = self.split(params)
        loss, grad_upper, grad_lower = _compute_ordinal_losses(
            self._margin(weights), self.level, np.cumsum(increments)
        )
        grad_thresholds = (
            np.bincount(self.level, grad_upper)[:-1]
            + np.bincount(self.level, grad_lower)[1:]
        )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, -np.expm1(-increments[1:])
        )
        grad_entries = -(grad_upper + grad_lower)[self.example] * self.value
        gradient = np.append(
            np.bincount(self.term, grad_entries, self.n_terms), grad_threshold_params
        )
        return loss.sum() + (self.l2 * params**2).sum() / 2, gradient + self.l2 * params

    def _descend(self, params: np.ndarray, tolerance: float) -> np.ndarray:
        """Run OWL-QN, preconditioned so that rare and common terms have similar curvature."""
        weights, increments = self.split(params)
        logits = self._margin(weights) - np.cumsum(increments)[:, None]
        variance = (1 - np.tanh(logits / 2) ** 2) / 4
        entry_curvature = variance.sum(axis=0)[self.example] * self.value**2
        increment_curvature = np.cumsum(variance.sum(axis=1)[::-1])[::-1] + 1
        curvature = np.append(
            np.bincount(self.term, entry_curvature, self.n_terms), increment_curvature
        )
        scaling = (curvature + self.l2) ** -0.5

        def scaled_objective(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = self._objective(scaled_params * scaling)
            return loss, gradient * scaling

        return scaling * minimise_owlqn(
            scaled_objective,
            params / scaling,
            self.l1 * scaling,
            tolerance * scaling / 2,
            _EVALUATIONS_PER_RUN,
        )
