"""Chances of the next order type on made-up paths, and settings read from JSON."""

import math

import pytest
from pyspark.sql import functions as F

from cartlens.config import CATEGORIES, SHOPPER_FEATURES, FeatureConfig, MixtureConfig
from cartlens.operators import paths as PA

ROWS = [
    # user, order, number, set, label
    (1, 13, 3, "prior", 2), (1, 11, 1, "prior", 1), (1, 12, 2, "prior", 1), (1, 14, 4, "train", 3), (1, 10, 5, "train", 2),
    (2, 21, 1, "prior", 2), (2, 20, 1, "prior", 1), (3, 31, 1, "prior", 3), (4, 41, 1, "train", 1), (5, 51, 1, "Prior", 1),
]


@pytest.fixture
def baskets(spark):
    return spark.createDataFrame(ROWS, "user_id long, order_id long, order_number int, eval_set string, label int").repartition(3)


def test_paths_and_targets(baskets):
    assert {r["user_id"]: r["path"] for r in PA.shopper_paths(baskets).collect()} == {1: [1, 1, 2], 2: [1, 2], 3: [3]}
    assert {r["user_id"]: r["label"] for r in PA.target_types(baskets).collect()} == {1: 2, 4: 1}


def test_chances(baskets):
    paths = PA.shopper_paths(baskets)
    shares = PA.type_shares(paths, 3)
    assert shares == pytest.approx([4 / 9, 3 / 9, 2 / 9])
    steps = PA.step_chances(paths, shares)
    assert steps[0] == pytest.approx([(1 + shares[0]) / 4, (2 + shares[1]) / 4, shares[2] / 4])
    assert steps[2] == pytest.approx(shares)
    chances = PA.next_type_chances(F.col("path"), steps, 2)
    found = {r["user_id"]: tuple(r)[1:] for r in paths.select("user_id", *chances).collect()}
    assert found[1] == pytest.approx([(2 + 2 * steps[1][0]) / 5, (1 + 2 * steps[1][1]) / 5, 2 * steps[1][2] / 5])
    assert all(sum(p) == pytest.approx(1) and min(p) > 0 for p in found.values())
    known = paths.where("user_id = 1").select(PA.loss(F.lit(2), chances)).first()[0]
    assert known == pytest.approx(-math.log(found[1][1]))
    assert PA.best_strength(paths, steps) in PA.STRENGTHS


def test_feature_settings():
    assert FeatureConfig.from_json("{}") == FeatureConfig() and FeatureConfig().shopper_features == SHOPPER_FEATURES
    text = '{"top_n": 5, "size_classes": [["few", 0, 3], ["many", 3, 99]], "mixture": {"n_components": 4}}'
    config = FeatureConfig.from_json(text)
    assert config.mixture == MixtureConfig(n_components=4) and config.categories == CATEGORIES and config.top_n == 5
    assert len(config.shopper_features) == 49 and config.shopper_features[35:37] == ("few", "many")
    with pytest.raises(TypeError):
        FeatureConfig.from_json('{"unknown": 1}')
