"""Each job against its reference SQL, on a regular and a dirty sample."""

from pathlib import Path

import pytest

from strata.plans import loads, short_volume
from strata.sources.tables import current_path
from tests.conftest import data_root
from tests.oracle import assert_matches


def test_partitioned_write_round_trip(spark, tmp_path):
    root = data_root("odd")
    path = str(tmp_path / "bronze_by_date")
    first = loads.write_bronze_partitioned_by_date(spark, root, path=path)
    assert_matches(first, root, loads.WRITE_BRONZE_PARTITIONED_BY_DATE_SQL)
    again = loads.write_bronze_partitioned_by_date(spark, root, path=path)
    assert_matches(again, root, loads.WRITE_BRONZE_PARTITIONED_BY_DATE_SQL)
    assert any(p.name == "trade_date=__HIVE_DEFAULT_PARTITION__" for p in Path(current_path(spark, path)).iterdir())
