"""Results reach their files line by line, and existing files stay."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from geoheat.plans.results import write_and_read_back
from geoheat.sources.store import new_run_dir


def test_written_lines_keep_order_and_are_never_replaced(spark):
    prefix = new_run_dir(spark, "writing-test") + "/out"
    zones = spark.createDataFrame([("-74,40,-73,41", 2), (" 1,2,3,4 ", 5)], "rectangle string, point_count bigint").orderBy("rectangle")
    cells = spark.createDataFrame([(3, 1, 2), (1, 1, 1)], "x int, y int, z int").coalesce(1)
    rows = write_and_read_back(spark, [zones, cells], prefix).orderBy("output_index", "line_no").collect()
    want = [(0, 1, '" 1,2,3,4 ",5'), (0, 2, '"-74,40,-73,41",2'), (1, 1, "3,1,2"), (1, 2, "1,1,1")]
    assert [tuple(r) for r in rows] == want
    with pytest.raises(AnalysisException):
        write_and_read_back(spark, [cells], prefix)
    assert spark.read.text(f"{prefix}0").count() == 2
