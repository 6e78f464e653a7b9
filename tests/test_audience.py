"""Test shuffle partitioning in the audience reports."""

import re

from tests.support import assert_rows_equal, get_final_plan
from tillbook.traffic.audience import device_cube


def test_device_cube_partition_count_scales_linearly_with_input_size(spark):
    def get_partition_count(num_rows):
        columns = (
            "'tv' AS device_type",
            "'tap' AS event_type",
            "id % 3 AS user_id",
            "id % 5 AS session_id",
        )
        cube = device_cube(spark.range(num_rows).selectExpr(*columns))
        plan = get_final_plan(cube)
        assert_rows_equal([row[3:] for row in cube.collect()], [(num_rows, 3, 5)] * 4)
        return int(
            re.search(
                r"hashpartitioning\(is_user#\w+, id#\w+, (\d+)\), REPARTITION", plan
            )[1]
        )

    num_rows = 500_000 * spark.sparkContext.defaultParallelism
    assert get_partition_count(2 * num_rows) == 2 * get_partition_count(num_rows)
