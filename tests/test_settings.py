import pytest

from boostframe import Settings


def test_from_params_parses_saved_param_map():
    params = {
        "eta": "0.2",
        "max_depth": "4",
        "lambda": 2,
        "alpha": 0.5,
        "gamma": None,
        "use_external_memory": "true",
        "booster": "gbtree",
        "rate_drop": "0.0",
        "sample_type": "uniform",
        "featuresCol": "x",
        "outputMargin": False,
    }
    expected = Settings(
        eta=0.2,
        max_depth=4,
        reg_lambda=2,
        reg_alpha=0.5,
        use_external_memory=True,
        num_round=7,
    )
    assert repr(Settings.from_params(params, num_round=7)) == repr(expected)


@pytest.mark.parametrize(
    "key, value",
    [
        ("eta", 0),
        ("eta", "fast"),
        ("eta", "NaN"),
        ("max_depth", 0),
        ("max_depth", 2.5),
        ("lambda", -1),
        ("subsample", 1.5),
        ("booster", "dart"),
        ("booster", "GBTree"),
        ("tree_method", "hist"),
        ("grow_policy", "lossguide"),
        ("rate_drop", 0.1),
        ("objective", "rank:pairwise"),
        ("use_external_memory", "perhaps"),
        ("checkpoint_interval", 2),
        ("etta", 0.1),
    ],
)
def test_unsupported_value_raises_error_with_param_name(key, value):
    with pytest.raises(ValueError, match=key):
        Settings.from_params({key: value})


@pytest.mark.parametrize(
    "params",
    [{"objective": "multi:softprob"}, {"objective": "binary:logistic", "num_class": 3}],
)
def test_rejects_mismatched_objective_and_num_class(params):
    with pytest.raises(ValueError, match="class"):
        Settings.from_params(params)


def test_leaf_values_are_regularized_then_clipped_then_scaled():
    settings = Settings(reg_alpha=1, reg_lambda=2, max_delta_step=1)
    assert [settings.leaf_value(gradient, 2.0) for gradient in (0.5, 3.0, -90.0)] == [
        0.0,
        -0.05,
        0.1,
    ]
    assert Settings(reg_lambda=0).leaf_value(0.0, 0.0) == 0.0
