"""Infer missing building use and zone ratios from the well-tagged parts of the map.

Map features whose OSM id is divisible by ``HOLDOUT_MODULUS`` are excluded from training. They are
marked as ``held_out`` so that each model can be evaluated from its own output.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmap.functions import geometry
from dwellmap.functions.tags import is_residential
from dwellmap.operators import buildings, landuse
from dwellmap.operators.zones import filter_small_zones, get_zone_shapes
from dwellmap.primitives.relational import join_totals
from dwellmap.primitives.scratch import materialize
from dwellmap.rules import RatioRules, TagLists

HOLDOUT_MODULUS = 5
# Values of the `building` tag that unambiguously indicate commercial use.
COMMERCIAL_BUILDINGS = ("retail", "commercial", "office")

_HELD_OUT_SQL = f"osm_id % {HOLDOUT_MODULUS} = 0 AS held_out"
_BLOCK_METRES = 250


def predict_building_use(
    polygons: DataFrame, points: DataFrame, tags: TagLists = TagLists()
) -> DataFrame:
    """Predict the probability ``p_commercial`` for each building using logistic regression.

    ``label`` is 0 for a residential tag, 1 for an unambiguously commercial one, and null otherwise.
    Features come from the building's geometry, the POIs inside it and the surrounding grid block.
    The building's tags and id are not used as features.
    """
    label = F.when(is_residential(tags), 0).when(
        F.col("building").isin(*COMMERCIAL_BUILDINGS), 1
    )
    building_stats = materialize(
        buildings.count_building_pois(
            polygons.filter("rings IS NOT NULL"), points, tags
        )
        .withColumn("label", label)
        .selectExpr(
            "osm_id",
            "part_no",
            "label",
            _HELD_OUT_SQL,
            "poi_count",
            f"abs({geometry.area('rings')}) AS area",
            f"{geometry.length('rings[0]')} AS perimeter",
            "size(flatten(rings)) AS vertices",
            *(
                f"floor(rings[0][0].{axis} / {_BLOCK_METRES}) AS block_{axis}"
                for axis in "xy"
            ),
        )
    )
    block_stats = building_stats.groupBy("block_x", "block_y").agg(
        F.expr("count(*) AS block_buildings"),
        F.expr("avg(log1p(area)) AS block_size"),
        F.expr("avg(int(poi_count > 0)) AS block_shops"),
    )
    features = _double_array(
        "log1p(area)",
        "area / (1 + perimeter * perimeter)",
        "log(vertices)",
        "int(poi_count > 0)",
        "log1p(poi_count)",
        "log(block_buildings)",
        "block_size",
        "block_shops",
    )
    dataset = materialize(
        join_totals(building_stats, block_stats, ["block_x", "block_y"])
    )
    dataset = dataset.withColumn("features", features)
    training = dataset.filter("label IS NOT NULL AND NOT held_out")
    num_examples, num_commercial = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < num_commercial < num_examples:
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
            _vectorize_features(training)
        )
        probability = 1 / (1 + F.exp(-_linear_score(model)))
    else:
        probability = F.lit((num_commercial + 1) / (num_examples + 2))
    return dataset.select(
        "osm_id", "part_no", "label", "held_out", probability.alias("p_commercial")
    )


def estimate_ratios(
    zones: DataFrame,
    polygons: DataFrame,
    points: DataFrame,
    rules: RatioRules = RatioRules(),
) -> DataFrame:
    """Estimate the ratio of each small zone that has a geometry, using ridge regression.

    The model is trained to predict ``stored_ratio`` from the zone's map features. It does not
    require any land-use class to be present in the zone.
    """
    dataset = materialize(_build_land_features(zones, polygons, points, rules))
    weights = (rules.outdoor_weight, rules.commercial_weight, rules.house_weight)
    min_ratio = float(min(weights))
    max_ratio = float(max(weights))
    baseline_sql = (
        f"coalesce(paired_ratio, plain_ratio, {(min_ratio + max_ratio) / 2}D)"
    )
    features = _double_array(
        baseline_sql,
        f"coalesce(plain_ratio, {baseline_sql})",
        "int(paired_ratio IS NULL)",
        "log1p(houses)",
        "log1p(commercials)",
        "log1p(abs(outdoor_area))",
        "log1p(abs(house_total + commercial_total))",
        "log1p(ground)",
    )
    dataset = dataset.withColumn("features", features)
    training = dataset.filter("stored_ratio IS NOT NULL AND NOT held_out")
    if training.isEmpty():
        predictions = dataset.withColumn("prediction", F.expr(baseline_sql))
    else:
        ridge = LinearRegression(
            labelCol="stored_ratio", regParam=0.001, solver="normal"
        )
        model = ridge.fit(_vectorize_features(training))
        predictions = dataset.withColumn("prediction", _linear_score(model))
    estimate = F.least(F.greatest("prediction", F.lit(min_ratio)), F.lit(max_ratio))
    return predictions.select(
        "zone_id", "stored_ratio", "held_out", estimate.alias("estimate")
    )


def _build_land_features(
    zones: DataFrame, polygons: DataFrame, points: DataFrame, rules: RatioRules
) -> DataFrame:
    small_zones = filter_small_zones(zones)
    (class_areas,) = landuse.compute_class_areas(
        small_zones, polygons, points, rules.tags
    )
    shapes_by_zone = get_zone_shapes(small_zones, polygons).groupBy("zone_osm_id")
    ratios = {
        "paired_ratio": landuse.weighted_ratio(
            "outdoor_area", "commercial_area", "house_area", rules
        ),
        "plain_ratio": landuse.weighted_ratio(
            "outdoor_area", "commercial_total", "house_total", rules
        ),
    }
    return (
        small_zones.selectExpr(
            "zone_id", "osm_id AS zone_osm_id", "ratio AS stored_ratio", _HELD_OUT_SQL
        )
        .join(
            shapes_by_zone.agg(F.expr(f"sum(abs({geometry.area('rings')})) AS ground")),
            "zone_osm_id",
        )
        .join(class_areas.drop("features"), "zone_osm_id", "left")
        .fillna(
            0,
            [
                "houses",
                "commercials",
                "house_total",
                "commercial_total",
                "outdoor_area",
            ],
        )
        .withColumns(ratios)
    )


def _double_array(*expressions: str) -> Column:
    return F.expr(f"array({', '.join(f'double({e})' for e in expressions)})")


def _vectorize_features(training: DataFrame) -> DataFrame:
    return training.withColumn("features", array_to_vector(F.col("features")))


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the dot product of ``features`` and the model's coefficients, plus the intercept.

    ``model.transform`` would serialise the model for the tasks, including the session referenced by
    its training summary. Spark can't serialise a session in which any job has observed metrics.
    """
    weights = enumerate(model.coefficients.toArray().tolist())
    return sum(
        (F.col("features")[i] * weight for i, weight in weights), F.lit(model.intercept)
    )
