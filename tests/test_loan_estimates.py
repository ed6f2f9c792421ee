"""Test that approximate profiles match the exact ones within their stated error bounds."""

import numpy as np
import pytest

from tallycast.plans.loans import queries
from tallycast.sources.schemas import LOANS
from tests.support import run_reference_query, to_pandas


def test_density_curves_match_exact_gaussian_kde(spark, data_dir):
    curves = to_pandas(
        queries.loan_density_curves(spark, data_dir), ["variable", "point_no"]
    )
    loans = run_reference_query(data_dir, "finite_loans")
    non_constant_cols = [
        name for name in LOANS.of_type("double") if loans[name].nunique() > 1
    ]
    assert sorted(curves.index.unique("variable")) == sorted(non_constant_cols)
    for name in non_constant_cols:
        values = loans[name].dropna().to_numpy()
        bandwidth, span = values.std(ddof=1) * len(values) ** -0.2, np.ptp(values)
        grid = np.linspace(values.min() - span / 2, values.max() + span / 2, 1000)
        exact = (
            np.array(
                [np.exp(-(((x - values) / bandwidth) ** 2) / 2).mean() for x in grid]
            )
            / bandwidth
            / np.sqrt(2 * np.pi)
        )
        assert curves.loc[name, "x"].to_numpy() == pytest.approx(
            grid, rel=1e-9, abs=1e-9 * span
        )
        assert curves.loc[name, "density"].to_numpy() == pytest.approx(
            exact, abs=1e-5 * exact.max()
        )
