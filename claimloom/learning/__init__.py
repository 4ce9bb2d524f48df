"""Models that impute missing values in the exports and rank records for manual review."""

# maxIter is effectively unlimited, so training stops only on the convergence tolerance.
CONVERGENCE_PARAMS = {"tol": 1e-6, "maxIter": 2**31 - 1}
