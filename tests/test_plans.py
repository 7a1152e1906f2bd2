"""Plan properties of the batch jobs at scale-relevant points."""

import pytest

from parcelkit.plans import consent, customers, labels, profiles, shipments, web
from parcelkit.sources.tables import read_table
from parcelkit.operators import shipments as sh

JOBS = [
    shipments.announcement_flatten, shipments.first_handover_events,
    shipments.announced_not_handed_over, shipments.duplicate_announcements_report,
    shipments.handover_rate_by_retailer, shipments.phone_quality_by_brand,
    shipments.approx_handover_delay_quantiles, shipments.late_ingestion_report,
    customers.account_flags, customers.cohort_summary,
    consent.optin_list_cleaning, consent.optin_list_cleaning_null_safe, consent.optin_suppression_audit,
    profiles.dominant_pickup_type_share, profiles.dominant_delivery_mode_share,
    profiles.recipient_department_share, profiles.sender_department_share,
    profiles.delivery_mode_mix_share, profiles.order_frequency_12m, profiles.approx_order_frequency,
    profiles.monthly_delivery_mode_share, profiles.approx_distinct_recipients_by_department,
    labels.monthly_label_segment_counts, labels.label_volume_by_brand_channel_month,
    labels.sender_volume_top, web.pickup_point_lookup, web.pickup_point_activity,
    web.recency_segment_counts,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_or_cartesian_products(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert not [f for f in FORBIDDEN if f in text], text


def test_newest_announcement_is_cut_before_the_shuffle(spark, sf0001):
    text = plan_text(sh.shipment_master(read_table(spark, sf0001, "announcements")))
    assert text.count("WindowGroupLimit") == 2


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    df = profiles.dominant_delivery_mode_share(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_type), IsNotNull(first_event_date), EqualTo(event_type,ParcelDelivered)" in text
    assert "ReadSchema: struct<shipping_id:string,event_type:string,delivery_mode:string,first_event_date:timestamp_ntz>" in text


def test_optout_anti_join_sort_merges_without_broadcasts(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(consent.optin_list_cleaning(spark, sf0001))
        assert "SortMergeJoin" in text and "LeftAnti" in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_events_are_aggregated_before_meeting_users(spark, sf0001):
    from parcelkit.operators import web_users as wu
    users, events, locations = (read_table(spark, sf0001, t)
                                for t in ("web_users", "parcel_events", "pickup_locations"))
    plan = wu.web_user_segments(users, events, locations)._jdf.queryExecution().optimizedPlan().toString()
    # the join on the normalised e-mail key has an aggregate below it on the events side
    join_at = plan.find("Join Inner, (_key")
    assert join_at >= 0
    assert "Aggregate [_key" in plan[join_at:]


def test_label_pairs_are_never_materialised(spark, sf0001):
    plan = labels.monthly_label_segments(spark, sf0001)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
