import numpy as np
import pytest

from scorecast.operators.moments import Moments
from scorecast.operators.solver import _kkt_violation, _objective, _proximal_gradient, fit_from_rows

X1 = np.array([[1.0], [2.0], [3.0], [4.0], [5.0]])
Y1 = np.array([2.0, 4.0, 5.0, 4.0, 5.0])

# (regParam, elasticNetParam, coefficient, intercept) for the one-feature closed form.
ONE_FEATURE = [
    (0.0, 0.0, 0.600000, 2.200000),
    (0.1, 0.0, 0.549809, 2.350572),
    (0.1, 0.1, 0.547913, 2.356260),
    (0.1, 1.0, 0.529289, 2.412132),
    (1.0, 1.0, 0.000000, 4.000000),
]


@pytest.mark.parametrize("reg,alpha,coef,intercept", ONE_FEATURE)
def test_one_feature_closed_form(reg, alpha, coef, intercept):
    b0, w = fit_from_rows(X1, Y1, reg, alpha)
    assert w[0] == pytest.approx(coef, abs=1e-6)
    assert b0 == pytest.approx(intercept, abs=1e-6)


def test_degenerate_inputs():
    b0, w = fit_from_rows(np.array([[1.0, 3.0], [2.0, 3.0], [3.0, 3.0]]), np.array([1.0, 2.0, 4.0]), 0.1, 0.1)
    assert w[1] == 0.0
    b0, w = fit_from_rows(np.array([[1.0], [2.0]]), np.array([7.0, 7.0]), 0.1, 0.1)
    assert w[0] == 0.0 and b0 == 7.0
    b0, w = fit_from_rows(np.array([[1.0]]), np.array([5.0]), 0.1, 0.1)
    assert w[0] == 0.0 and b0 == 5.0


def _standardized(X, y, reg, alpha):
    n = len(y)
    xm = X.mean(0)
    Xc = X - xm
    sx = Xc.std(0)
    keep = sx > 0
    yc = y - y.mean()
    sy = yc.std()
    R = (Xc[:, keep].T @ Xc[:, keep] / n) / np.outer(sx[keep], sx[keep])
    c = (Xc[:, keep].T @ yc / n) / sx[keep]
    Q = R + reg * (1 - alpha) / sy * np.eye(keep.sum())
    return Q, c, reg * alpha, keep, sx


@pytest.mark.parametrize("n", [12, 30, 400])
@pytest.mark.parametrize("reg,alpha", [(0.1, 0.1), (0.1, 1.0), (1.0, 1.0), (0.1, 0.0)])
def test_matches_brute_force_optimum_on_collinear_one_hot(n, reg, alpha):
    rng = np.random.default_rng(n)
    X = np.hstack([rng.normal(size=(n, 6)), np.eye(8)[rng.integers(0, 8, size=n)]])
    y = X[:, :3] @ np.array([3.0, -1.0, 0.5]) + 5 * X[:, 6] + rng.normal(size=n) + 60
    b0, w = fit_from_rows(X, y, reg, alpha)
    Q, c, tau, keep, sx = _standardized(X, y, reg, alpha)
    b = w[keep] * sx[keep]
    best = _proximal_gradient(Q, c, tau, np.zeros(len(c)), 200000, 1e-14)
    assert _objective(Q, c, tau, b) <= _objective(Q, c, tau, best) + 1e-9
    assert _kkt_violation(Q, c, tau, b) < 1e-8


def test_added_moments_agree_with_rows():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(200, 5))
    X[:, 2] = 1 / 3  # never changes, so its weight is 0
    y = X @ np.arange(5.0) + rng.normal(size=200)
    b0, w = fit_from_rows(X, y, 0.1, 0.1)
    parts = [Moments.of_rows(part) for part in np.array_split(np.column_stack([X, y]), [3, 4, 90])]
    added = Moments.unpack((parts[0] + parts[1] + (parts[2] + parts[3])).pack())
    b1, w1 = added.fit(0.1, 0.1)
    assert added.n == 200 and w1[2] == 0.0
    assert np.allclose(w, w1, atol=1e-9) and b0 == pytest.approx(b1, abs=1e-9)


def test_matches_mllib_linear_regression(spark):
    from pyspark.ml.linalg import Vectors
    from pyspark.ml.regression import LinearRegression

    rng = np.random.default_rng(7)
    X = rng.normal(size=(300, 4))
    y = X @ np.array([2.0, -1.0, 0.0, 0.5]) + rng.normal(size=300) + 10
    df = spark.createDataFrame([(Vectors.dense(x.tolist()), float(t)) for x, t in zip(X, y)], ["features", "label"])
    for reg, alpha in [(0.1, 0.0), (0.1, 0.1), (0.1, 1.0)]:
        model = LinearRegression(maxIter=1000, tol=1e-12, regParam=reg, elasticNetParam=alpha).fit(df)
        b0, w = fit_from_rows(X, y, reg, alpha)
        assert np.allclose(w, model.coefficients.toArray(), atol=1e-5)
        assert b0 == pytest.approx(model.intercept, abs=1e-5)


def test_no_penalty_on_dependent_features_gives_small_weights():
    rng = np.random.default_rng(5)
    level = rng.integers(0, 3, 40)
    X = np.column_stack([rng.normal(size=40), *[(level == k).astype(float) for k in range(3)]])
    y = 2 * X[:, 0] + level + 1.0
    b0, w = fit_from_rows(X, y, 0.0, 0.1)
    assert np.allclose(b0 + X @ w, y) and np.abs(w).max() < 10
    few = rng.normal(size=(5, 30))
    b0, w = fit_from_rows(few, y[:5], 0.0, 0.0)
    assert np.allclose(b0 + few @ w, y[:5])
