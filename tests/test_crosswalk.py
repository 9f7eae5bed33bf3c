"""The crosswalk of player keys against its SQL."""

import pytest

from panelspark.plans import cohort
from tests.conftest import assert_matches_sql, duck


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_crosswalk_equals_its_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(cohort.player_key_crosswalk(spark, tables), duck(tables), cohort.PLAYER_KEY_CROSSWALK_SQL)
