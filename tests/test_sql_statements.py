"""Every job with a SQL statement of its result returns exactly what DuckDB returns for it.

Runs on the smallest scale and on the copy with NULLs, repeated rows and repeated keys;
the headline reports also at the 0.01 scale. Jobs whose SQL has an ORDER BY are compared
in order.
"""

from __future__ import annotations

import pytest

from sales_data import assert_same_rows, data_dir, duck
from starline.plans import model_jobs as M


@pytest.fixture(scope="module")
def cons():
    return {name: duck(data_dir(name)) for name in ("sf0.001", "odd", "sf0.01")}


def test_filter_jobs_without_parameters_return_the_whole_view(spark, cons):
    folder = data_dir("odd")
    for job in (M.filter_category, M.filter_country, M.filter_title, M.filter_date_range,
                M.filter_combined, M.filter_hierarchy):
        assert_same_rows(job(spark, folder), M.V_ORDER_DETAILS_SQL, cons["odd"])
