import numpy as np

from clickloom.ml.stumps import boost_stumps
from clickloom.operators.features import names
from clickloom.plans.feature_sets import WHOLE_NUMBER_FEATURES
from clickloom.queries.features import FEATURE_MATRIX_SQL
from tests.brute_force import approx_values
from tests.samples import create_dataframe


def fit_brute_force_stumps(feature_matrix, num_rounds):
    """Fit boosted stumps by evaluating every feature value as a split threshold on the unaggregated rows."""
    labels = feature_matrix["is_attributed"].to_numpy()
    weights = 1 + 199 * labels
    margins = np.zeros(len(labels))
    for round_index in range(num_rounds):
        p = 1 / (1 + np.exp(-margins))
        gradient_stats = np.array([weights * (labels - p), weights * p * (1 - p)])
        best_split = None
        for feature in names(WHOLE_NUMBER_FEATURES):
            values = feature_matrix[feature].fillna(-1).to_numpy()
            for threshold in np.unique(values):
                left_mask = values <= threshold
                if 10 <= left_mask.sum() <= len(left_mask) - 10:
                    (gl, hl), (gr, hr) = (
                        gradient_stats @ left_mask,
                        gradient_stats @ ~left_mask,
                    )
                    gain = gl**2 / hl + gr**2 / hr - (gl + gr) ** 2 / (hl + hr)
                    if best_split is None or gain > best_split[0] * (1 + 1e-10):
                        best_split = (
                            gain,
                            feature,
                            threshold,
                            left_mask,
                            gl / hl,
                            gr / hr,
                        )
        gain, feature, threshold, left_mask, left_step, right_step = best_split
        learning_rate = 0.1 * 0.998**round_index
        margins += learning_rate * np.where(left_mask, left_step, right_step)
        yield round_index + 1, feature, threshold, gain, learning_rate * left_step, learning_rate * right_step


def test_breaks_ties_by_feature_order_then_lowest_threshold(spark):
    rows = [
        {"a": value, "b": 100 - 7 * value, "y": int(value in (0, 9))}
        for value in range(10)
    ] * 3
    (stump,) = boost_stumps(
        create_dataframe(spark, rows, "a int, b int, y int"),
        ["b", "a"],
        "y",
        1,
        lambda _: 1.0,
    )
    assert (stump.feature, stump.threshold) == ("b", 37)


def test_returns_no_stumps_without_valid_split(spark):
    df = create_dataframe(
        spark, [{"a": value, "y": value % 2} for value in range(19)], "a int, y int"
    )
    assert boost_stumps(df, ["a"], "y", 3, lambda _: 0.1, min_side_rows=10) == []
