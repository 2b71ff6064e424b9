from clickloom.plans.click_log import read_log
from clickloom.plans.matrix import feature_matrix
from tests.plans import get_shuffled_columns


def test_feature_matrix_does_not_shuffle_derivable_columns(spark, awkward_dir):
    shuffled_columns = get_shuffled_columns(
        feature_matrix(read_log(spark, awkward_dir))
    )
    assert "click_time" in shuffled_columns
    assert not shuffled_columns & {"minute", "second", "dayofweek"}
