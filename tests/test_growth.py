"""Growth fits against closed forms and the conditions of a maximum. All counts are made up."""

from datetime import date, timedelta

import numpy as np
import pytest

from seqledger.plans.growth import fit_growth, lineage_growth


def test_two_weeks_have_a_closed_form():
    k, n = np.array([3.0, 8.0]), np.array([10.0, 12.0])
    slope, error = fit_growth(np.array([5.0, 7.0]), k, n)
    odds = np.log(k / (n - k))
    assert slope == pytest.approx((odds[1] - odds[0]) / 2)
    assert error == pytest.approx(np.sqrt((1 / k + 1 / (n - k)).sum()) / 2)


def test_maximum_of_many_weeks():
    rng = np.random.default_rng(3)
    for trial in range(30):
        week, n = np.arange(40.0) + 2600, rng.integers(1, 500, 40).astype(float)
        k = rng.binomial(n.astype(int), 1 / (1 + np.exp(-(week - 2620) * rng.normal(0, 0.4) + 3))).astype(float)
        slope, error = fit_growth(week, k, n)
        if slope is None:
            continue
        moved = fit_growth(week - 2600, k, n)
        assert moved == pytest.approx((slope, error), rel=1e-7)
        likelihood = lambda a, b: (k * (a + b * (week - 2620)) - n * np.logaddexp(0, a + b * (week - 2620))).sum()

        def profile(b):
            low, high = -60.0, 60.0
            for _ in range(200):
                third = (high - low) / 3
                low, high = (low + third, high) if likelihood(low + third, b) < likelihood(high - third, b) else (low, high - third)
            return likelihood(low, b)

        assert profile(slope) >= max(profile(slope - 1e-3), profile(slope + 1e-3))
        assert profile(slope) - profile(slope + error) == pytest.approx(0.5, rel=0.35)


@pytest.mark.parametrize("k", [[4, 0, 0], [0, 0, 2], [4, 2, 0], [4, 5, 6], [0, 5, 6]])
def test_no_finite_maximum(k):
    assert fit_growth(np.arange(3.0), np.array(k, float), np.array([4.0, 5.0, 6.0])) == (None, None)


def test_lineages_are_fitted_from_distinct_samples(spark):
    first = date(2021, 1, 4)
    rows = []
    for week, (a, b) in enumerate([(1, 9), (0, 0), (4, 6), (5, 5)]):
        day = (first + timedelta(days=7 * week + week)).strftime("%Y%m%d")
        rows += [(f"1k_{day}", f"s{week}-{i}", "A" if i < a else "B") for i in range(a + b)] * 2
    rows += [("1k_none", "x", "A"), ("1k_none", "y", "C")]
    found = {r.lineage: r for r in lineage_growth(spark.createDataFrame(rows, "grouping string, SAMPLE_ID string, lineage string")).collect()}
    slope, error = fit_growth(np.array([0.0, 2, 3]), np.array([1.0, 4, 5]), np.array([10.0, 10, 10]))
    assert set(found) == {"A", "B"} and found["A"].samples == 10 and found["B"].samples == 20
    assert (found["A"].growth, found["A"].std_error) == pytest.approx((slope, error))
    assert (found["B"].growth, found["B"].std_error) == pytest.approx((-slope, error))
    alone = spark.createDataFrame([("1k_20210104", "s", "A")], "grouping string, SAMPLE_ID string, lineage string")
    assert [tuple(r) for r in lineage_growth(alone).collect()] == [("A", 1, None, None)]
    assert lineage_growth(alone.limit(0)).isEmpty()
