import pytest

from clickloom.queries import clicks, features
from tests.sql_check import assert_matches_sql


def test_feature_matrix_ends_with_predictor_columns_in_order(spark, empty_dir):
    assert features.click_feature_matrix(spark, empty_dir).columns[6:] == """
        ip_app_device_os_channel_nextClick ip_os_device_nextClick ip_os_app_device_nextClick
        device_channel_nextClick app_device_channel_nextClick ip_by_os_cumcount ip_device_os_by_app_cumcount
        ip_by_channel_countuniq ip_device_os_by_app_countuniq ip_day_by_hour_countuniq ip_by_app_countuniq
        ip_app_by_os_countuniq ip_by_device_countuniq app_by_channel_countuniq ip_day_hour_count ip_app_count
        ip_app_os_count ip_channel_count ip_device_os_app_count ip_device_count app_channel_count
        ip_day_channel_by_hour_var ip_app_os_by_hour_var ip_app_channel_by_day_var
        app device os channel hour day minute second dayofweek
    """.split()


def test_head_rows_limits_output_to_count(spark, awkward_dir):
    expected_sql = f"SELECT * FROM ({clicks.FIRST_ROWS_SQL}) WHERE row_pos < 7"
    assert_matches_sql(
        clicks.head_rows(spark, awkward_dir, count=7), expected_sql, awkward_dir
    )
