"""Jobs that serve every request end to end, against the sequential fit of the sample tables."""

from __future__ import annotations

import numpy as np
import pandas as pd

from kforge.plans import generators
from kforge.plans.points import clean_points


def test_suite_files_have_the_sizes_of_their_headers(spark, data_dir, scratch, monkeypatch):
    """The cases of up to 20,000 points; the larger ones differ in n alone."""
    cases = [case for case in generators.TEST_SUITE if case[1] <= 20_000]
    monkeypatch.setattr(generators, "TEST_SUITE", tuple(cases))
    rows = {r.case_name: r for r in generators.generate_test_suite_job(spark, f"{data_dir}/sf0.01", scratch).collect()}
    assert {name: (r.n, r.d, r.k, r.byte_size) for name, r in rows.items()} == {
        name: (n, d, k, 12 + 8 * n * d) for name, n, d, k, _ in cases
    }
