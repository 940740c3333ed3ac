"""Playing style models that use a skater's six per-game rates as features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, when

from rinkstats.models.regression import fit_logistic
from rinkstats.operators.joins import join_unnested
from rinkstats.operators.neighbours import nearest_neighbours
from rinkstats.reports.players import PER_GAME_RATES, skater_rates
from rinkstats.session import materialize
from rinkstats.tables import Tables

# Rates based on fewer games than this are too noisy to use.
MIN_GAMES = 5
NUM_COMPARABLES = 5
NUM_ROLES = 5
# Players whose id is a multiple of this are held out of training to measure accuracy.
HOLDOUT_MODULUS = 5


def _get_regular_skaters(tables: Tables) -> DataFrame:
    rates = skater_rates(tables).filter(col("games") >= MIN_GAMES)
    return rates.select("player_id", "games", *PER_GAME_RATES)


def style_vectors(tables: Tables) -> DataFrame:
    """Return each regular skater's rate ``vector``, standardized to zero mean and unit variance."""
    skaters = materialize(_get_regular_skaters(tables))
    # Compare min and max to detect constant rates, since rounding can give them a nonzero stddev.
    rate_stats = skaters.selectExpr(
        *[
            f"struct(avg({r}), stddev_pop({r}), min({r}) < max({r}))"
            for r in PER_GAME_RATES
        ]
    ).first()
    z_scores = [
        (col(rate) - mean) / stddev if has_variance else lit(0.0)
        for rate, (mean, stddev, has_variance) in zip(
            PER_GAME_RATES, rate_stats, strict=True
        )
    ]
    return skaters.select("player_id", "games", array(*z_scores).alias("vector"))


def similar_skaters(tables: Tables, count: int = NUM_COMPARABLES) -> DataFrame:
    """Find each regular skater's nearest neighbours by style vector, across all leagues."""
    vectors = style_vectors(tables).withColumnRenamed("player_id", "id")
    return nearest_neighbours(vectors, count).withColumnsRenamed(
        {"id": "player_id", "neighbour": "neighbour_id"}
    )


def skater_role_clusters(tables: Tables, roles: int = NUM_ROLES) -> DataFrame:
    """Assign each regular skater a zero-based ``cluster`` using k-means on all style vectors."""
    skaters = style_vectors(tables).withColumn("features", array_to_vector("vector"))
    if skaters.isEmpty():
        clustered = skaters.withColumn("cluster", lit(0))
    else:
        clustered = (
            KMeans(k=roles, seed=0, predictionCol="cluster")
            .fit(skaters)
            .transform(skaters)
        )
    return clustered.select("player_id", "games", "cluster")


def position_model(tables: Tables) -> DataFrame:
    """Classify each regular skater as forward (``F``) or defence (``D``) from style alone.

    ``predicted`` is the model's output and ``known`` is the recorded position, if valid.
    ``held_out`` marks the holdout set, which is excluded from training.
    """
    positions = tables.players.selectExpr(
        "player_id",
        "CASE WHEN position_code = 'D' THEN 'D' WHEN position_code IN ('C', 'L', 'R') THEN 'F' END"
        " AS known",
    )
    skaters = materialize(
        join_unnested(
            _get_regular_skaters(tables), positions, ["player_id"]
        ).withColumn("held_out", col("player_id") % HOLDOUT_MODULUS == 0)
    )
    train_df = skaters.filter("known IS NOT NULL AND NOT held_out")
    defence_probability = fit_logistic(
        train_df, PER_GAME_RATES, col("known") == "D", penalty=0.001
    )
    predicted = when(defence_probability > 0.5, "D").otherwise("F")
    return skaters.select(
        "player_id", "known", "held_out", predicted.alias("predicted")
    )
