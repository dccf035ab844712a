"""NumPy solver for per-series regressions: many responses on one design matrix, each with its own missing rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from macroloom.operators.matrices import ColumnArrays

# For unit-norm columns, singular values below this threshold are treated as rounding error.
RANK_TOLERANCE = 1e-10
# The corresponding threshold for eigenvalues of Gram matrices, which add rounding error of their own.
GRAM_TOLERANCE = 1e-13

FIT_SCHEMA = (
    "sample_no int, response_no int, regressor_no int, n bigint, k int, "
    "beta double, se double, r2 double, regressor_sd double, regressor_rss double"
)
_ESTIMATE_COLUMNS = ("k", "beta", "se", "r2", "regressor_sd", "regressor_rss")


def column_norms(columns: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each column, or 1 for all-zero columns so that the result is a safe divisor."""
    norms = np.linalg.norm(columns, axis=0)
    return np.where(norms > 0, norms, 1.0)


def orthonormal_basis(columns: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space. Its column count is the rank, regardless of column scaling."""
    left_vectors, singular_values, _ = np.linalg.svd(
        columns / column_norms(columns), full_matrices=False
    )
    return left_vectors[:, singular_values > RANK_TOLERANCE]


class SharedControls:
    """Control variables shared by many fits. Their factorization is cached per row mask."""

    def __init__(self, columns: np.ndarray):
        self.columns = columns
        self.complete = np.isfinite(columns).all(axis=1)
        self._bases: dict[bytes, np.ndarray] = {}

    def fit(
        self,
        responses: np.ndarray,
        regressors: np.ndarray,
        extra_controls: np.ndarray,
        samples: np.ndarray,
    ) -> Iterator[ColumnArrays]:
        """Like :func:`fit_samples`, using the shared controls plus the response-specific ``extra_controls``."""
        complete = (
            self.complete
            & np.isfinite(regressors).all(axis=1)
            & np.isfinite(extra_controls).all(axis=1)
        )
        usable = complete & np.isfinite(responses).any(axis=1)
        cache = {}
        for sample_no, rows in enumerate(usable & samples.T):
            if rows.any():
                if rows.tobytes() not in cache:
                    cache[rows.tobytes()] = _fit_responses(
                        responses[rows].T,
                        regressors[rows],
                        self._basis(rows, extra_controls),
                    )
                fit = cache[rows.tobytes()]
                yield {"sample_no": np.full(len(fit["n"]), sample_no), **fit}

    def fit_parts(
        self,
        responses: np.ndarray,
        regressors: np.ndarray,
        extra_controls: np.ndarray,
        samples: np.ndarray,
    ) -> Iterator[ColumnArrays]:
        """Like :meth:`fit`, but each sample has its own block of ``regressors``, fitted one at a time on its rows.

        Either all regressors in a block are identified or none are. ``rss_share`` is the ratio of each regressor's
        ``regressor_rss`` to that of the first in its block.
        """
        usable = (
            self.complete
            & np.isfinite(extra_controls).all(axis=1)
            & np.isfinite(responses).any(axis=1)
        )
        blocks = regressors.reshape(*samples.shape, -1)
        for sample_no, rows in enumerate(
            usable & (samples & np.isfinite(blocks).all(axis=2)).T
        ):
            if rows.any():
                fit = _fit_responses(
                    responses[rows].T,
                    blocks[rows, sample_no],
                    self._basis(rows, extra_controls),
                    jointly=False,
                )
                rss = fit["regressor_rss"].reshape(-1, blocks.shape[2])
                yield {
                    "sample_no": np.full(rss.size, sample_no),
                    **fit,
                    "rss_share": (rss / rss[:, :1]).ravel(),
                }

    def _basis(self, rows: np.ndarray, extra_controls: np.ndarray) -> np.ndarray:
        """Return an orthonormal basis of the shared controls on ``rows``, extended to span ``extra_controls``."""
        if rows.tobytes() not in self._bases:
            self._bases[rows.tobytes()] = orthonormal_basis(self.columns[rows])
        shared = self._bases[rows.tobytes()]
        extra = extra_controls[rows]
        if not extra.size or shared.shape[1] == len(shared):
            return shared
        extra = extra / column_norms(extra)
        left_vectors, singular_values, _ = np.linalg.svd(
            extra - shared @ (shared.T @ extra), full_matrices=False
        )
        extra = left_vectors[:, singular_values > RANK_TOLERANCE]
        # Reorthogonalize, because normalizing a near-zero residual amplifies its rounding error along the shared basis.
        return np.concatenate([shared, extra - shared @ (shared.T @ extra)], axis=1)


def fit_samples(
    responses: np.ndarray,
    regressors: np.ndarray,
    controls: np.ndarray,
    samples: np.ndarray,
) -> Iterator[ColumnArrays]:
    """Yield the ``FIT_SCHEMA`` columns for each column of ``samples``. Samples with identical rows are solved once."""
    return SharedControls(controls).fit(responses, regressors, controls[:, :0], samples)


def _fit_responses(
    responses: np.ndarray,
    regressors: np.ndarray,
    basis: np.ndarray,
    jointly: bool = True,
) -> ColumnArrays:
    """Fit each row of ``responses`` on its non-missing periods by partialling out the controls (Lovell 1963)."""
    present = np.isfinite(responses, order="C")
    [response_idx] = present.any(axis=1).nonzero()
    responses = responses[response_idx]
    present = present[response_idx]
    num_regressors = regressors.shape[1]
    n = present.sum(axis=1)
    estimates = np.full((len(_ESTIMATE_COLUMNS), len(n), num_regressors), np.nan)
    if (to_fit := ~_is_spanned(present, n, basis)).any():
        with np.errstate(divide="ignore", invalid="ignore"):
            estimates[:, to_fit] = _compute_estimates(
                responses[to_fit],
                present[to_fit],
                n[to_fit, None],
                regressors,
                basis,
                jointly,
            )
    labels = {
        "response_no": response_idx.repeat(num_regressors),
        "regressor_no": np.arange(len(n) * num_regressors) % num_regressors,
    }
    return {
        **labels,
        "n": n.repeat(num_regressors),
        **dict(zip(_ESTIMATE_COLUMNS, estimates.reshape(len(_ESTIMATE_COLUMNS), -1))),
    }


def _is_spanned(present: np.ndarray, n: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Flag responses known to be saturated: they have so few observations that the controls fit any values exactly."""
    if basis.shape[1] == len(basis) or n.min() > basis.shape[1]:
        return n <= basis.shape[1]
    rows = present[np.where(n <= basis.shape[1], n, 0).argmax()]
    # If these rows are linearly independent, so is every subset of them.
    independent = np.linalg.svdvals(basis[rows])[-1] ** 2 > GRAM_TOLERANCE
    return independent & ~present[:, ~rows].any(axis=1)


def _compute_estimates(
    responses: np.ndarray,
    present: np.ndarray,
    n: np.ndarray,
    regressors: np.ndarray,
    basis: np.ndarray,
    jointly: bool,
) -> np.ndarray:
    """Compute the ``_ESTIMATE_COLUMNS`` per response and regressor, with NaN where they are not identified."""
    norms = column_norms(regressors)
    mask = present[:, None].astype(float)
    # Axes are (response, regressor, period). The response itself is the last entry on the regressor axis.
    targets = np.empty((len(responses), len(norms) + 1, len(regressors)))
    np.multiply(np.ascontiguousarray((regressors / norms).T), mask, out=targets[:, :-1])
    targets[:, -1] = np.where(present, responses, 0.0)
    centered = targets - (np.vecdot(targets, mask) / n)[:, :, None]
    centered *= mask
    tss = np.vecdot(centered, centered)
    k = _partial_out(targets, mask, basis)[:, None]
    x, y = targets[:, :-1], targets[:, -1:]

    if len(norms) == 1 or not jointly:
        rss = np.vecdot(x, x)
        k = k + 1
        singular_values = np.sqrt(rss)
        beta = np.vecdot(x, y) / rss
        residuals = y - beta[:, :, None] * x
    else:
        u, singular_values, vh = np.linalg.svd(x.mT, full_matrices=False)
        weights = (vh.mT / singular_values.clip(min=RANK_TOLERANCE)[:, None]) @ u.mT
        k = k + len(norms)
        rss = 1 / np.vecdot(weights, weights)
        beta = np.vecdot(weights, y)
        # From here on, each regressor is also residualized on the other regressors.
        residuals = y - beta[:, None] @ x
        x = weights * rss[:, :, None]

    scores = x * residuals
    is_varying = np.fmax.reduce(responses, axis=1) > np.fmin.reduce(responses, axis=1)
    estimates = np.broadcast_arrays(
        k,
        beta / norms,
        np.sqrt(np.vecdot(scores, scores) * (n / (n - k))) / (rss * norms),
        np.where(
            is_varying[:, None],
            1 - np.vecdot(residuals, residuals) / tss[:, -1:],
            np.nan,
        ),
        np.sqrt(tss[:, :-1] / (n - 1)) * norms,
        rss * norms**2,
    )
    return np.where(
        (n > k) & (singular_values.min(axis=1, keepdims=True) > RANK_TOLERANCE),
        estimates,
        np.nan,
    )


def _partial_out(
    targets: np.ndarray, mask: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Residualize ``targets`` on the basis in place, over each response's observed periods. Return the rank on those.

    The controls are factorized once. A response typically has few missing periods, so it is corrected with a low-rank
    update (Woodbury 1950) whose size is the smaller of the missing-period count and the basis dimension. Adjacent
    responses with the same missingness pattern share one update.
    """
    missing = mask[:, 0] == 0
    basis_dim = basis.shape[1]
    is_new_pattern = np.concatenate([[True], (missing[1:] != missing[:-1]).any(axis=1)])
    missing = missing[is_new_pattern]
    pattern_idx = is_new_pattern.cumsum() - 1
    missing_counts = missing.sum(axis=1)
    max_missing = missing_counts.max()
    dropped = np.zeros((len(missing), max_missing, basis_dim))
    dropped[np.arange(max_missing) < missing_counts[:, None]] = basis[
        missing.nonzero()[1]
    ]
    size = min(max_missing, basis_dim)
    inverse, rank = _pseudo_inverse(
        np.eye(size)
        - (dropped @ dropped.mT if max_missing < basis_dim else dropped.mT @ dropped)
    )
    # A second pass removes the rounding error that an ill-conditioned system introduces in the first.
    num_passes = (
        1 if np.abs(inverse).max(initial=0.0) < 100 and rank.min() == size else 2
    )
    inverse = inverse[pattern_idx]
    dropped = dropped[pattern_idx]
    flat_targets = targets.reshape(-1, len(basis))
    for _ in range(num_passes):
        coords = (flat_targets @ basis).reshape(*targets.shape[:2], basis_dim)
        coords = (
            coords + coords @ dropped.mT @ inverse @ dropped
            if max_missing < basis_dim
            else coords @ inverse
        )
        flat_targets -= coords.reshape(len(flat_targets), basis_dim) @ basis.T
        targets *= mask
    return basis_dim - size + rank[pattern_idx]


def _pseudo_inverse(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pseudoinverses and ranks of Gram matrices. Only near-singular ones need an eigendecomposition."""
    size = grams.shape[1]
    inverse = np.linalg.inv(grams + GRAM_TOLERANCE * np.eye(size))
    near_singular = np.abs(inverse).max(axis=(1, 2), initial=0.0) > 1e4
    rank = np.full(len(grams), size)
    if near_singular.any():
        eigvals, eigvecs = np.linalg.eigh(grams[near_singular])
        is_nonzero = eigvals > GRAM_TOLERANCE
        inverse[near_singular] = (
            eigvecs * (is_nonzero / eigvals.clip(min=GRAM_TOLERANCE))[:, None]
        ) @ eigvecs.mT
        rank[near_singular] = is_nonzero.sum(axis=1)
    return inverse, rank
