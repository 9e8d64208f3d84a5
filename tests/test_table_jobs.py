"""Table jobs agree with their reference SQL on the tables with odd rows."""

import pytest
from shelfrec.plans import preparation as pr
from shelfrec.plans import reference_sql as rs
from tests.oracle import assert_same_rows


def test_users_by_activity_order(spark, odd_dir):
    assert_same_rows(pr.users_by_activity(spark, odd_dir), odd_dir, rs.USERS_BY_ACTIVITY_SQL, ordered=True)
