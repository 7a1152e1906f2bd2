"""Each job against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from parcelkit.plans import consent, customers, labels, profiles, shipments, web
from parcelkit.plans.reference import reference_sql
from tests.compare import diff, duckdb_over
from tests.conftest import data_root

JOBS = {
    "account_flags": customers.account_flags,
    "customer_activity_cohorts": customers.customer_activity_cohorts,
    "cohort_summary": customers.cohort_summary,
    "announced_not_handed_over": shipments.announced_not_handed_over,
    "handover_delay_by_brand_month": shipments.handover_delay_by_brand_month,
    "duplicate_announcements_report": shipments.duplicate_announcements_report,
    "phone_quality_by_brand": shipments.phone_quality_by_brand,
    "handover_rate_by_retailer": shipments.handover_rate_by_retailer,
    "late_ingestion_report": shipments.late_ingestion_report,
    "label_volume_by_brand_channel_month": labels.label_volume_by_brand_channel_month,
    "optin_list_cleaning": consent.optin_list_cleaning,
    "optin_list_cleaning_null_safe": consent.optin_list_cleaning_null_safe,
    "optin_suppression_audit": consent.optin_suppression_audit,
    "dominant_pickup_type_share": profiles.dominant_pickup_type_share,
    "dominant_delivery_mode_share": profiles.dominant_delivery_mode_share,
    "recipient_department_share": profiles.recipient_department_share,
    "sender_department_share": profiles.sender_department_share,
    "delivery_mode_mix_share": profiles.delivery_mode_mix_share,
    "order_frequency_12m": profiles.order_frequency_12m,
    "monthly_delivery_mode_share": profiles.monthly_delivery_mode_share,
    "shipment_master_build": shipments.shipment_master_build,
    "announcement_flatten": shipments.announcement_flatten,
    "phone_cleaning": shipments.phone_cleaning,
    "latest_announcement_per_shipment": shipments.latest_announcement_per_shipment,
    "first_handover_events": shipments.first_handover_events,
    "handled_shipments": shipments.handled_shipments,
    "announcement_validation_quarantine": shipments.announcement_validation_quarantine,
    "monthly_label_segments": labels.monthly_label_segments,
    "monthly_label_segments_by_parcel": labels.monthly_label_segments_by_parcel,
    "monthly_label_segment_counts": labels.monthly_label_segment_counts,
    "sender_volume_top": labels.sender_volume_top,
    "pickup_point_lookup": web.pickup_point_lookup,
    "web_user_segmentation": web.web_user_segmentation,
    "web_user_segmentation_with_prospects": web.web_user_segmentation_with_prospects,
    "recency_segment_counts": web.recency_segment_counts,
    "pickup_point_activity": web.pickup_point_activity,
    "shipment_status_funnel": shipments.shipment_status_funnel,
    "customer_identity_links": shipments.customer_identity_links,
    "optin_list_quality": consent.optin_list_quality,
}

SQL = reference_sql()


def test_every_reference_sql_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    result = JOBS[name](spark, sf001)
    con = duckdb_over(sf001)
    duck = con.execute(SQL[name])
    assert [d[0] for d in duck.description] == result.columns
    problem = diff(result.collect(), duck.fetchall())
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    result = JOBS[name](spark, odd)
    duck = duckdb_over(odd).execute(SQL[name])
    problem = diff(result.collect(), duck.fetchall())
    assert problem is None, problem
