"""Expected results for each job, from its brute-force reference implementation or its SQL cross-check."""

from macroloom.cross_checks import cross_check_names
from macroloom.registry import get_all_jobs
from tests.brute_force import (
    autoregression,
    edits,
    gaps,
    projections,
    rates,
    regressions,
    shocks,
    snapshots,
    studies,
)
from tests.support import ROUNDING_TOLERANCE, cross_check

REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (
        autoregression,
        edits,
        gaps,
        projections,
        rates,
        regressions,
        shocks,
        snapshots,
        studies,
    )
    for name in get_all_jobs()
    if hasattr(module, name)
}
EXACT_JOBS = sorted(
    name
    for name in get_all_jobs()
    if name in REFERENCE_IMPLEMENTATIONS or name in cross_check_names()
)

# Two numerically stable solvers agree to roughly this tolerance on the most ill-conditioned design matrices.
SOLVER_TOLERANCE = 1e-6


def expected_rows(name, data_dir):
    return (
        REFERENCE_IMPLEMENTATIONS[name](data_dir)
        if name in REFERENCE_IMPLEMENTATIONS
        else cross_check(data_dir, name)
    )


def tolerance(name):
    return SOLVER_TOLERANCE if name in REFERENCE_IMPLEMENTATIONS else ROUNDING_TOLERANCE
