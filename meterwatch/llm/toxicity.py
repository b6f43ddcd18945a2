"""A toxicity classifier regularised to be insensitive to identity terms.

The model is a sparse logistic regression on words and word prefixes. Weights are non-negative, so adding benign text
cannot mask toxic content. Counterfactual logit pairing (Garg et al., 2019) adds a second loss term: every labelled
sentence containing an identity term is paired with variants that name another group, and the squared logit difference
is penalised. Spark runs feature selection, aggregates that penalty into a sparse matrix and deduplicates examples into
weighted rows. Training sums gradients over those rows, on the driver for small inputs and on the executors otherwise.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.arrays import (
    Columns,
    distinct,
    lengths_to_offsets,
    lengths_to_indices,
)
from meterwatch.llm.identity_terms import (
    IDENTITY_TERMS,
    TermFamilies,
    generate_counterfactuals,
)
from meterwatch.llm.memory import release_memory
from meterwatch.llm.scratch import ScratchTable, small_footprint
from meterwatch.llm.text import TokenisedTexts, iter_chunks, text_or_empty
from meterwatch.operators.joins import with_join_hint

STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARKER = "-"
CHUNK_BYTES = 2_000_000
LABEL_BYTES = 32
SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
# Chi-squared critical value for p = 0.001 with one degree of freedom.
G_TEST_CRITICAL_VALUE = 10.83
# In a large sample most common words are significant, so also require this ratio of toxic to clean frequency.
MIN_LIFT = 3
VOTES_PER_TEXT = 16
DAMPING = 0.5
LBFGS_HISTORY_SIZE = 30
MAX_LINE_SEARCH_STEPS = 30
SUFFICIENT_DECREASE = 1e-4


@dataclass(frozen=True)
class ToxicityParams:
    """Training parameters for the toxicity classifier.

    ``pairing`` weights the mean squared logit difference of counterfactual pairs relative to the mean log loss.
    ``sparsity`` is the L1 penalty, in units of labelled rows. Training uses the labels of at most ``max_labels``
    documents, sampled by ID hash, and stops when no weight update would exceed ``tolerance``. A training matrix with
    more than ``local_cells`` non-zero entries stays on the executors, which affects the model only through rounding.
    """

    pairing: float = 10.0
    identity_terms: TermFamilies = IDENTITY_TERMS
    sparsity: float = 0.5
    tolerance: float = 1e-5
    max_labels: int = 200_000
    local_cells: int = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose logit is ``bias`` plus ``weight * (1 + ln(count))`` for each feature in the text."""

    weights: dict[str, float]
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null and empty texts are scored on the bias alone."""
        features = list(self.weights)
        weights = np.array(list(self.weights.values()))
        bias = self.bias

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = [np.empty(0)]
            for chunk in iter_chunks([pa.record_batch({"text": texts})], CHUNK_BYTES):
                rows, cols, values = _build_sparse_features(chunk["text"], features)
                logits.append(
                    bias + np.bincount(rows, weights[cols] * values, chunk.num_rows)
                )
            release_memory()
            return pa.array(_sigmoid(np.concatenate(logits)))

        return toxicity(F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit(""))))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose ``text`` scores below ``threshold``."""
    return docs.where(model.score(F.col("text")) < threshold)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, params: ToxicityParams = ToxicityParams()
) -> ToxicityModel:
    """Train on the ``text`` of the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Null IDs and labels are ignored, and conflicting labels resolve to toxic. Null text is treated as empty, and
    documents are not deduplicated. Without toxic examples, every text gets the same score, which is below 0.5.
    """
    valid = labels.where(F.col("toxic").cast("int").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid = valid.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) == 1).alias("toxic")
    )
    sampled = with_join_hint(
        valid.orderBy(F.xxhash64("doc_id")).limit(params.max_labels),
        params.max_labels * LABEL_BYTES,
    )
    labelled = docs.select(
        "doc_id", F.make_valid_utf8(text_or_empty()).alias("text")
    ).join(sampled, "doc_id")
    examples = ScratchTable(labelled.drop("doc_id"), "examples")
    n_examples, n_toxic = examples.rows.agg(F.count("*"), F.count_if("toxic")).first()
    with small_footprint(docs.sparkSession):
        features = _select_features(
            examples.rows, n_toxic, n_examples - n_toxic, params
        )
        pairing_matrix = _build_pairing_matrix(
            examples.rows, features, params.identity_terms
        )
    matrix = ScratchTable(_build_training_matrix(examples.rows, features), "matrix")
    examples.discard()
    objective = partial(
        _objective,
        _make_loss_fn(matrix, params.local_cells),
        pairing_matrix,
        n_examples,
        params,
    )
    initial_coefs = np.append(
        np.zeros(len(features)),
        np.log((n_toxic + 0.25) / (n_examples - n_toxic + 0.75)),
    )
    *weights, bias = _minimise(objective, initial_coefs, params.tolerance).tolist()
    matrix.discard()
    return ToxicityModel(
        {name: weight for name, weight in zip(features, weights) if weight > 0}, bias
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _feature_names(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their prefixes for each stem length (null where the word is too short)."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), STEM_MARKER, ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _build_sparse_features(
    texts: pa.Array, features: Sequence[str] | pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse ``texts`` by ``features`` matrix in COO format: row indices, column indices and values."""
    tokens = TokenisedTexts.normalised(texts)
    names = pa.concat_arrays(list(_feature_names(tokens.distinct)))
    feature_idx = (
        pc.index_in(names, pa.array(features, pa.string())).fill_null(-1).to_numpy()
    )
    feature_idx = feature_idx.reshape(len(STEM_LENGTHS) + 1, -1)
    has_feature = (feature_idx >= 0).any(axis=0)[tokens.codes]
    token_cols = feature_idx[:, tokens.codes[has_feature]]
    token_rows = np.broadcast_to(tokens.text_numbers()[has_feature], token_cols.shape)
    (rows, cols), inverse = distinct(
        [token_rows[token_cols >= 0], token_cols[token_cols >= 0]]
    )
    return rows, cols, 1 + np.log(np.bincount(inverse))


def _select_features(
    examples: DataFrame, n_toxic: int, n_clean: int, params: ToxicityParams
) -> list[str]:
    """Select features that are much more frequent in toxic texts than in clean ones and significant under a G-test.

    Each toxic text votes only for its top-ranked features, so duplicates of one text cannot dominate the selection.
    """

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            names = pa.concat_arrays(
                list(_feature_names(TokenisedTexts.normalised(chunk["text"]).distinct))
            )
            names = names.drop_null().unique()
            rows, cols, _ = _build_sparse_features(chunk["text"], names)
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[rows]
            counts = [
                np.bincount(cols[mask], minlength=len(names))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch([names, *counts], ["feature", "in_toxic", "in_clean"])

    def g_test_term(count: Column, class_size: int, marginal: Column) -> Column:
        return F.when(
            count > 0,
            2 * count * F.log(count / marginal * (n_toxic + n_clean) / class_size),
        ).otherwise(0)

    doc_freqs = examples.mapInArrow(
        count_by_label, "feature string, in_toxic long, in_clean long"
    )
    doc_freqs = (
        doc_freqs.groupBy("feature")
        .sum("in_toxic", "in_clean")
        .toDF(*doc_freqs.columns)
    )
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean")
    n_present = in_toxic + in_clean
    n_absent = n_toxic + n_clean - in_toxic - in_clean
    g_stat = sum(
        g_test_term(count, class_size, n_present)
        + g_test_term(class_size - count, class_size, n_absent)
        for count, class_size in ((in_toxic, n_toxic), (in_clean, n_clean))
    )
    is_candidate = (
        (in_toxic > 1)
        & (in_toxic * n_clean >= MIN_LIFT * in_clean * n_toxic)
        & (g_stat >= G_TEST_CRITICAL_VALUE)
    )
    candidates = doc_freqs.where(is_candidate).select(
        "feature", "in_toxic", ((in_clean + 1) / in_toxic).alias("odds")
    )
    sort_keys = [
        ("odds", "ascending"),
        ("in_toxic", "descending"),
        ("feature", "ascending"),
    ]
    names = candidates.toArrow().sort_by(sort_keys)["feature"].combine_chunks()
    return names.filter(
        _document_frequencies(examples.where("toxic"), names, VOTES_PER_TEXT) > 0
    ).to_pylist()


def _document_frequencies(
    examples: DataFrame, features: pa.Array, top_k: int
) -> np.ndarray:
    """Return each feature's document frequency, counting a text's first ``top_k`` matches in ``features`` order."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(features), np.int64)
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            rows, cols, _ = _build_sparse_features(chunk["text"], features)
            top_features = cols[lengths_to_indices(np.bincount(rows))[1] < top_k]
            counts += np.bincount(top_features, minlength=len(features))
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    totals = (
        examples.select("text")
        .mapInArrow(count_partition, "place long, texts long")
        .groupBy("place")
        .sum("texts")
    )
    return np.bincount(
        *(column.to_numpy() for column in totals.toArrow()), len(features)
    )


def _build_pairing_matrix(
    examples: DataFrame, features: Sequence[str], families: TermFamilies
) -> Columns:
    """Build the matrix M such that w'Mw is the mean squared logit difference over all counterfactual sentence pairs.

    Returns M in COO format: row indices, column indices and values.
    """
    terms = [term for family in families for term in family]
    if not terms:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    term_pattern = rf"(?i)(^|\W)({'|'.join(map(re.escape, terms))})(\W|$)"
    feature_to_idx = {name: idx for idx, name in enumerate(features)}

    def vectorise(words: Sequence[str]) -> Counter:
        stems = [
            word[:length] + STEM_MARKER
            for word in words
            for length in STEM_LENGTHS
            if len(word) >= length
        ]
        counts = Counter(
            feature_to_idx[name] for name in (*words, *stems) if name in feature_to_idx
        )
        return Counter({idx: 1 + np.log(count) for idx, count in counts.items()})

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = Counter({(-1, -1): 0.0})
        for words in _iter_matching_sentences(term_pattern, batches):
            original = vectorise(words)
            for variant in map(vectorise, generate_counterfactuals(words, families)):
                delta = {
                    i: variant[i] - original[i]
                    for i in {*original, *variant}
                    if variant[i] != original[i]
                }
                sums.update(
                    {(i, j): delta[i] * delta[j] for i, j in product(delta, delta)}
                )
                sums[-1, -1] += 1
        rows, cols = zip(*sums)
        yield pa.record_batch(
            {"one": rows, "other": cols, "total": list(sums.values())}
        )

    partial_sums = examples.select("text").mapInArrow(
        sum_outer_products, "one long, other long, total double"
    )
    rows, cols, totals = (
        column.to_numpy()
        for column in partial_sums.groupBy("one", "other").sum("total").toArrow()
    )
    is_entry = rows >= 0
    return rows[is_entry], cols[is_entry], totals[is_entry] / totals[~is_entry].sum()


def _iter_matching_sentences(
    pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[str]]:
    """Yield the tokens of each sentence that matches ``pattern``."""
    for batch in batches:
        for text in (
            batch["text"]
            .filter(pc.match_substring_regex(batch["text"], pattern))
            .to_pylist()
        ):
            sentences = [
                sentence
                for sentence in SENTENCE_PATTERN.findall(text)
                if re.search(pattern, sentence)
            ]
            tokens = TokenisedTexts.normalised(pa.array(sentences, pa.string()))
            words, offsets = tokens.distinct.take(
                tokens.codes
            ).to_pylist(), lengths_to_offsets(tokens.lengths)
            yield from (words[start:end] for start, end in zip(offsets, offsets[1:]))


def _build_training_matrix(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build the sparse training matrix: one row per distinct (``features``, ``values``), with text counts by label."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            rows, cols, values = _build_sparse_features(chunk["text"], features)
            offsets = lengths_to_offsets(np.bincount(rows, minlength=chunk.num_rows))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, array) for array in (cols, values)
            ]
            yield pa.record_batch(
                [chunk["toxic"], *list_arrays], ["toxic", "features", "values"]
            )

    vectors = examples.mapInArrow(
        vectorise, "toxic boolean, features array<int>, values array<double>"
    )
    counts = F.count_if("toxic").alias("n_toxic"), F.count_if(~F.col("toxic")).alias(
        "n_clean"
    )
    return (
        vectors.groupBy("features", "values")
        .agg(*counts)
        .withColumn("n_cells", F.size("features"))
    )


def _loss_sums(batches: Iterable[pa.RecordBatch], coefs: np.ndarray) -> np.ndarray:
    """Return the summed log loss, gradient and Hessian diagonal at ``coefs`` (weights, then bias) as one array."""
    sums = np.zeros(1 + 2 * len(coefs))
    for batch in batches:
        cols, values = (
            batch[name].flatten().to_numpy() for name in ("features", "values")
        )
        n_toxic, n_clean, n_cells = (
            batch[name].to_numpy() for name in ("n_toxic", "n_clean", "n_cells")
        )
        rows = np.repeat(np.arange(batch.num_rows), n_cells)
        logits = coefs[-1] + np.bincount(rows, coefs[cols] * values, batch.num_rows)
        toxic_loss = np.logaddexp(0, -logits)
        clean_loss = np.logaddexp(0, logits)
        p_toxic = np.exp(-toxic_loss)
        p_clean = np.exp(-clean_loss)
        error = n_clean * p_toxic - n_toxic * p_clean
        variance = (n_toxic + n_clean) * p_toxic * p_clean
        grad = np.bincount(cols, values * error[rows], len(coefs) - 1)
        hess_diag = np.bincount(cols, values**2 * variance[rows], len(coefs) - 1)
        sums += np.hstack(
            [
                (n_toxic * toxic_loss + n_clean * clean_loss).sum(),
                grad,
                error.sum(),
                hess_diag,
                variance.sum(),
            ]
        )
    return sums


def _make_loss_fn(
    matrix: ScratchTable, local_cells: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that evaluates ``_loss_sums`` over all rows of ``matrix``.

    A small matrix is collected to the driver once, which avoids a Spark job per step.
    """
    if matrix.totals("n_cells")[1] <= local_cells:
        table = matrix.rows.withColumn(
            "order", F.xxhash64("features", "values")
        ).toArrow()
        return partial(_loss_sums, table.sort_by("order").combine_chunks().to_batches())

    def compute_distributed_loss(coefs: np.ndarray) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = _loss_sums(batches, coefs)
            yield pa.record_batch(
                {"place": np.flatnonzero(sums), "total": sums[sums != 0]}
            )

        totals = (
            matrix.rows.mapInArrow(sum_partition, "place long, total double")
            .groupBy("place")
            .sum("total")
        )
        return np.bincount(
            *(column.to_numpy() for column in totals.toArrow()), 1 + 2 * len(coefs)
        )

    return compute_distributed_loss


def _objective(
    loss_fn: Callable[[np.ndarray], np.ndarray],
    pairing_matrix: Columns,
    n_examples: int,
    params: ToxicityParams,
    coefs: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return log loss + sparsity * sum(w) + the pairing penalty, with its gradient and damped Hessian diagonal.

    The bias is regularised by one pseudo-example with a soft label of 0.25, which keeps it finite for any labels.
    """
    (rows, cols, values), weights, bias, sums = (
        pairing_matrix,
        coefs[:-1],
        coefs[-1],
        loss_fn(coefs),
    )
    values, p_bias = 2 * params.pairing * n_examples * values, np.exp(
        -np.logaddexp(0, -bias)
    )
    pair_grad, pair_hess = (
        np.bincount(rows, values * factor, len(weights))
        for factor in (weights[cols], rows == cols)
    )
    grad, hess_diag = sums[1:].reshape(2, -1)
    return (
        sums[0]
        + weights @ (params.sparsity + pair_grad / 2)
        + np.logaddexp(0, bias)
        - bias / 4,
        grad + np.append(params.sparsity + pair_grad, p_bias - 0.25),
        hess_diag + np.append(pair_hess, p_bias * (1 - p_bias)) + DAMPING,
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple], coefs: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run projected L-BFGS from ``coefs``, subject to w >= 0. Only aggregates over the examples are required."""
    lower_bounds = np.append(np.zeros(len(coefs) - 1), -np.inf)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, grad, hess_diag = objective(coefs)
    while True:
        projected = np.maximum(coefs - grad / hess_diag, lower_bounds)
        if np.abs(projected - coefs).max() <= tolerance:
            return coefs
        direction, is_free = projected - coefs, projected > lower_bounds
        direction[is_free] = -_newton_step(
            grad[is_free], hess_diag[is_free], [pair[:, is_free] for pair in history]
        )
        direction /= max(1.0, np.abs(direction).max())
        for n_backtracks in range(MAX_LINE_SEARCH_STEPS):
            candidate = np.maximum(coefs + direction / 2**n_backtracks, lower_bounds)
            result = objective(candidate)
            if result[0] < loss + SUFFICIENT_DECREASE * min(
                0.0, grad @ (candidate - coefs)
            ):
                history.append(np.array([candidate - coefs, result[1] - grad]))
                coefs, (loss, grad, hess_diag) = candidate, result
                break
        else:
            # With an empty history this is a descent direction, so the line search can only fail due to rounding.
            if not history:
                return coefs
            history.clear()


def _newton_step(
    grad: np.ndarray, hess_diag: np.ndarray, history: Sequence[np.ndarray]
) -> np.ndarray:
    """Multiply ``grad`` by the approximate inverse Hessian using the L-BFGS two-loop recursion.

    Each ``history`` entry holds a previous step ``s`` and the resulting change in gradient ``y``.
    """
    curvature_pairs = [(s, y) for s, y in history if s @ y > 1e-10 * (y @ y)]
    step, alphas = grad.copy(), []
    for s, y in reversed(curvature_pairs):
        alphas.append(s @ step / (s @ y))
        step -= alphas[-1] * y
    step /= hess_diag
    for s, y in curvature_pairs:
        step += (alphas.pop() - y @ step / (s @ y)) * s
    return step
