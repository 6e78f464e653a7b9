"""Tests for the physical plan properties that determine whether a query scales to large datasets."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_final_plan
from tillbook import schemas
from tillbook.catalog import all_queries
from tillbook.models.recommendations import recommend_pages
from tillbook.operators.graphs import connected_components, shortest_path_lengths
from tillbook.operators.pagerank import page_rank
from tillbook.reports.definitions import daily_sales, aggregate_device_counts
from tillbook.session import sql_settings
from tillbook.sources.csv_folders import read_csv_by_header
from tillbook.sources.tables import EVENTS, SALES
from tillbook.sources.uploads import read_records, extract_upload_headers
from tillbook.streaming.events import DedupStream
from tillbook.traffic.audience import group_linked_users
from tillbook.traffic.navigation import compute_page_transitions

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.files.maxPartitionBytes": "30k",
}


@pytest.fixture
def plan_of(spark, data_dirs):
    return lambda name: get_final_plan(all_queries()[name](spark, data_dirs["sf0.001"]))


def test_reports_prune_columns_and_partially_aggregate_before_shuffle(spark, data_dirs):
    sales_plan = get_final_plan(daily_sales(SALES.history(spark, data_dirs["sf0.001"])))
    assert "struct<date:date,region:string,quantity:int,price:double>" in sales_plan
    assert "partial_sum" in sales_plan and sales_plan.count("Exchange") == 1
    events_plan = get_final_plan(
        aggregate_device_counts(EVENTS.history(spark, data_dirs["sf0.001"]))
    )
    assert (
        "struct<user_id:string,event_type:string,session_id:string,device_type:string>"
        in events_plan
    )
    assert events_plan.count("Exchange") == 2


def test_uploaded_lines_are_split_once_and_not_shuffled(spark, data_dirs):
    plan = get_final_plan(
        SALES.records(spark, data_dirs["sf0.001"])
        .filter("quantity > 5")
        .select("region")
    )
    assert (
        plan.count("split(if (EndsWith(line#") == 1 and "hashpartitioning" not in plan
    )
    assert "_text_price" not in plan


def test_large_upload_uses_skew_join_when_headers_cannot_be_broadcast(spark):
    uploads = spark.range(0, 60_000, numPartitions=16).selectExpr(
        "if(id < 40000, 'huge', string(id div 100)) AS file_name",
        "TIMESTAMP_NTZ '2023-12-02' AS uploaded_at",
        "if(id < 40000, id, id % 100) + 1 AS line_no",
        "if(line_no = 1, 'quantity', string(id)) AS line",
    )
    with sql_settings(spark, SKEW_JOIN_CONF):
        count_df = read_records(uploads, schemas.SALES).agg(F.count("quantity"))
        plan = get_final_plan(count_df)
    assert "skew=true" in plan and "Broadcast" not in plan
    assert_rows_equal(count_df, [(60_000 - 201,)])


def test_top_products_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("top_products_by_region"))


def test_event_filters_are_pushed_down_to_scan(spark, plan_of):
    with sql_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of("purchase_attribution")
    assert "EqualTo(event_type,buy)" in plan and "EqualTo(event_type,search)" in plan
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "sorted_event_export",
        "product_revenue_pareto",
        "sales_rep_ranking",
        "active_users",
        "page_analysis",
    ],
)
def test_large_results_avoid_single_partition_exchange(plan_of, name):
    assert "SinglePartition" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "combine_totals",
        "label_variants",
        "device_overlap",
        "product_recommendations",
        "literal_table",
    ],
)
def test_plans_avoid_cross_joins_and_python_execution(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|ExistingRDD", plan_of(name)
    )


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the final plan of every DataFrame a test writes to Parquet, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_final_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def test_header_extraction_avoids_sort_and_full_text_scan(
    spark, data_dirs, stored_plans
):
    with sql_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        extract_upload_headers(SALES.uploads(spark, data_dirs["sf0.001"]))
    (plan,) = stored_plans
    (text_scan,) = [line for line in plan.splitlines() if "line:string" in line]
    assert "Sort" not in plan and "EqualTo(line_no,1)" in text_scan


def test_csv_reader_avoids_header_sort_and_uses_skew_join_for_large_file(
    spark, tmp_path, stored_plans
):
    for name, num_lines in [("huge", 40_000), *((str(i), 10) for i in range(20))]:
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(["quantity", *map(str, range(num_lines))])
        )
    with sql_settings(spark, SKEW_JOIN_CONF):
        plan = get_final_plan(
            read_csv_by_header(spark, str(tmp_path), schemas.SALES).agg(
                F.count("quantity")
            )
        )
    assert "Sort" not in stored_plans[0] and "skew=true" in plan


@pytest.mark.parametrize("search", ["components", "distances"])
def test_graph_search_uses_skew_join_for_hub_when_broadcast_is_disabled(
    spark, stored_plans, search
):
    nodes = spark.range(1, 20_000, numPartitions=8)
    edges = nodes.selectExpr("if(id % 10 = 0, id - 1, 0) AS source", "id AS target")
    with sql_settings(spark, SKEW_JOIN_CONF):
        if search == "components":
            connected_components(edges)
        else:
            shortest_path_lengths(edges, spark.range(1).toDF("node"))
    assert any("skew=true" in plan for plan in stored_plans)


def get_skew_join_keys(*plans):
    """Return the first join key of every skew join in the given plans."""
    return {
        key for plan in plans for key in re.findall(r"Join\(skew=true\) \[(\w+)#", plan)
    }


def generate_events(spark, **columns):
    """Generate one page view per second, with ``columns`` given as SQL expressions over a sequential ``id``."""
    timestamp_expr = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2023-06-01') AS timestamp"
    column_exprs = [f"string({expr}) AS {name}" for name, expr in columns.items()]
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        timestamp_expr, *column_exprs
    )


def test_page_transitions_use_skew_join_for_home_page(spark):
    events = generate_events(
        spark, session_id="id div 3", page="if(id % 3 = 0, '/', md5(string(id)))"
    )
    with sql_settings(spark, SKEW_JOIN_CONF):
        assert "source" in get_skew_join_keys(
            get_final_plan(compute_page_transitions(events))
        )


def test_linked_users_use_skew_joins_for_large_session_and_component(
    spark, stored_plans
):
    events = generate_events(
        spark, session_id="if(id % 3 > 0, -1, id div 6)", user_id="md5(string(id))"
    )
    with sql_settings(spark, SKEW_JOIN_CONF):
        last_plan = get_final_plan(group_linked_users(events))
    assert {"session_id", "component"} <= get_skew_join_keys(*stored_plans, last_plan)


def test_page_rank_edge_indexing_uses_skew_joins_on_both_endpoints(spark, stored_plans):
    nodes = spark.range(0, 20_000, numPartitions=8).toDF("node")
    edges = nodes.filter("node > 0").selectExpr(
        "stack(2, 0L, node, node, 0L) AS (source, target)", "1 weight"
    )
    with sql_settings(spark, SKEW_JOIN_CONF):
        page_rank(nodes, edges, damping=0.1, tolerance=0.5)
    assert {"node", "target"} <= get_skew_join_keys(*stored_plans)


def test_recommendations_use_skew_joins_for_shared_account_and_popular_product(
    spark, stored_plans
):
    user_expr = "if(id % 3 = 0, -1, id div 3)"
    page_expr = "'/p/' || if(id % 3 = 1, -1, id div 3)"
    # A key with a third of the rows exceeds the 5x skew factor only with more than eight partitions.
    with sql_settings(spark, SKEW_JOIN_CONF | {"spark.sql.shuffle.partitions": "24"}):
        recommend_pages(
            generate_events(spark, user_id=user_expr, page=page_expr),
            date(2023, 7, 1),
            count=1,
            sweeps=1,
        )
    assert {"user_id", "page", "item"} <= get_skew_join_keys(*stored_plans)


def make_events_from_ids(ids_df):
    return ids_df.selectExpr(
        "string(id) AS user_id",
        "'view' AS event_type",
        "timestampadd(HOUR, int(id % 48), TIMESTAMP_NTZ '2023-06-01') AS timestamp",
        "string(NULL) AS page",
        "'s' AS session_id",
        "'phone' AS device_type",
    )


def test_batch_deduplication_shuffles_and_writes_once(spark, tmp_path, stored_plans):
    job = DedupStream(spark, str(tmp_path))
    job.write_batch(make_events_from_ids(spark.range(100)), 0)
    stored_plans.clear()
    with sql_settings(spark, SKEW_JOIN_CONF):
        job.write_batch(
            make_events_from_ids(spark.range(400).selectExpr("id % 200 AS id")), 1
        )
    (plan,) = [plan for plan in stored_plans if "Sample" not in plan]
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert_rows_equal(job.read(), make_events_from_ids(spark.range(200)))


def test_heavily_duplicated_rows_are_aggregated_before_range_partitioning(
    spark, tmp_path
):
    events = make_events_from_ids(
        spark.range(100_000).selectExpr("least(id, 99) AS id")
    )
    new_events = DedupStream(spark, str(tmp_path)).unseen(events, 0)
    assert (
        "HashAggregate" in get_final_plan(new_events).partition("rangepartitioning")[2]
    )
    assert_rows_equal(new_events, make_events_from_ids(spark.range(100)))
