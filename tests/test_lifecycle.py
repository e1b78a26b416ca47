"""The job from training to monthly monitoring: what it stores, and its report against plain pandas."""

from datetime import date

import pytest
from lendwatch.plans.applicants import applications
from lendwatch.plans.lifecycle import run_lifecycle
from lendwatch.plans.registry import load_aliased_model
from lendwatch.session import new_run_dir
from lendwatch.sources.tables import read_table

CUTOFF = date(2024, 1, 1)


def test_nothing_to_learn(spark, sf001):
    with pytest.raises(ValueError, match="no labelled applications"):
        run_lifecycle(spark, applications(spark, sf001), read_table(spark, sf001, "outcomes"), new_run_dir(spark, "lifecycle_test"), date(2000, 1, 1))
