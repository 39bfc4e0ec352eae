"""Alerts for unusual payments of new orders, by detectors trained on past ones.

Scaling, k-means centres, isolation forest and both alert limits are fitted once
on the orders before a cut-off and saved. Orders from then on arrive as a
stream. Each batch builds the payment features of its own orders only and is
scored with the saved detectors, so an order's result depends neither on other
new orders nor on how they are split into batches.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lens.functions.columns import parse_datetime
from lens.operators.iforest import fit_forest, score_forest
from lens.operators.kmeans import assign_clusters, fit_best_kmeans
from lens.operators.quantiles import exact_quantile
from lens.plans.payment_anomaly import CONTAMINATION, SCALED_FEATURES, payment_feature_table
from lens.session import work_path
from lens.sources.sinks import stage
from lens.sources.tables import Sources, distinct_rows, parse_dates
from lens.streaming.incremental import read_batches, run_stream

CUT = "2018-07-01 00:00:00"
ALERTS = ("order_id string, z array<double>, centre array<double>, kmeans_distance double, kmeans_limit double, "
          "iforest_score double, iforest_limit double, is_alert boolean")


class OrderSubset(Sources):
    """The sources with only the given raw orders, and only the lines and payments of these."""

    def __init__(self, spark: SparkSession, data_dir: str, orders: DataFrame):
        super().__init__(spark, data_dir)
        self.orders = orders

    def table(self, name: str, cluster_on: tuple[str, ...] = (), columns: tuple[str, ...] = ()) -> DataFrame:
        if name == "shop_orders":
            return parse_dates(distinct_rows(self.orders, name, cluster_on, columns), name)
        if name in ("order_items", "order_payments"):
            own = self.raw(name).join(self.orders.select("order_id"), "order_id", "left_semi")
            return parse_dates(distinct_rows(own, name, cluster_on, columns), name)
        return super().table(name, cluster_on, columns)


@dataclass
class PaymentDetectors:
    """Everything that scoring a new order needs; its size does not grow with the data."""
    means: list[float]
    deviations: list[float]
    centres: list[list[float]]
    forest: dict[str, list]
    sample_size: int
    kmeans_limit: float = float("inf")
    iforest_limit: float = float("inf")

    def scaled(self, features: DataFrame) -> DataFrame:
        """The features of each order as one vector, scaled as in training."""
        z = [(F.col(name).cast("double") - mean) / deviation if deviation else F.lit(0.0)
             for name, mean, deviation in zip(SCALED_FEATURES, self.means, self.deviations)]
        return features.select("order_id", F.array(*z).alias("z"))

    def scores(self, vectors: DataFrame) -> DataFrame:
        """Distance to the nearest centre and isolation score of each (order_id, z)."""
        near = assign_clusters(vectors, "order_id", "z", self.centres).drop("cluster")
        isolated = score_forest(vectors, "order_id", "z", pd.DataFrame(self.forest), self.sample_size)
        return vectors.join(near, "order_id").join(isolated, "order_id")

    def alerts(self, vectors: DataFrame) -> DataFrame:
        """Scores, limits and whether either score is above its limit."""
        over = (F.col("kmeans_distance") > self.kmeans_limit) | (F.col("iforest_score") > self.iforest_limit)
        return self.scores(vectors).select(
            "order_id", "z", "centre", "kmeans_distance", F.lit(self.kmeans_limit).alias("kmeans_limit"),
            "iforest_score", F.lit(self.iforest_limit).alias("iforest_limit"), over.alias("is_alert"))


def train_detectors(spark: SparkSession, data_dir: str, cut: str, work_dir: str) -> PaymentDetectors:
    """Fit the detectors on the payment features of orders purchased before ``cut``."""
    orders = Sources(spark, data_dir).raw("shop_orders")
    past = orders.where(parse_datetime("order_purchase_timestamp") < F.lit(cut).cast("timestamp_ntz"))
    features = stage(spark, payment_feature_table(OrderSubset(spark, data_dir, past)), work_dir, data_dir, "training")
    numbers = [F.col(name).cast("double") for name in SCALED_FEATURES]
    found = features.agg(*map(F.avg, numbers), *map(F.stddev_pop, numbers)).first()
    if found[0] is None:
        raise ValueError(f"no complete order was purchased before {cut}")
    means, deviations = list(found[:len(numbers)]), list(found[len(numbers):])
    model = PaymentDetectors(means, deviations, [], {}, 0)
    z = stage(spark, model.scaled(features), work_dir, data_dir, "vectors")
    nodes, model.sample_size = fit_forest(z, "order_id", "z")
    model.forest = nodes.to_dict("list")
    model.centres = [centre.tolist() for centre in fit_best_kmeans(z, "z", k=5, starts=10).clusterCenters()]
    scores = stage(spark, model.scores(z), work_dir, data_dir, "scores")
    model.kmeans_limit = exact_quantile(scores, "kmeans_distance", 1 - CONTAMINATION)
    model.iforest_limit = exact_quantile(scores, "iforest_score", 1 - CONTAMINATION)
    return model


def saved_detectors(spark: SparkSession, path: str, train: Callable[[], PaymentDetectors]) -> PaymentDetectors:
    """The detectors saved at ``path``; trained and saved first if there are none."""
    try:
        saved = spark.read.text(path).head(1)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        saved = []
    if not saved:  # also where a run stopped before it had saved them
        saved = [(json.dumps(asdict(train())),)]
        spark.createDataFrame(saved, "value string").coalesce(1).write.mode("overwrite").text(path)
    return PaymentDetectors(**json.loads(saved[0][0]))


def payment_alert_stream(spark: SparkSession, data_dir: str, source_dir: str, out_dir: str, model: PaymentDetectors,
                         cut: str = CUT, files_per_batch: int | None = None) -> DataFrame:
    """Score the orders that arrive in ``source_dir`` and were purchased from ``cut`` on; return all results so far.

    An order repeated in a later batch is known by the stream's state. Each batch
    writes a folder of its own, which a replay after a stop writes again.
    """
    orders = read_batches(spark, source_dir, "shop_orders", files_per_batch)
    new = orders.where(parse_datetime("order_purchase_timestamp") >= F.lit(cut).cast("timestamp_ntz"))

    def score(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read for the orders, their lines and their payments
        try:
            vectors = model.scaled(payment_feature_table(OrderSubset(spark, data_dir, batch))).persist()
            model.alerts(vectors).write.mode("overwrite").parquet(f"{out_dir}/alerts/batch_id={batch_id}")
            vectors.unpersist()
        finally:
            batch.unpersist()

    run_stream(new.dropDuplicates(["order_id"]), score, f"{out_dir}/checkpoint")
    return spark.read.schema(ALERTS).parquet(f"{out_dir}/alerts").drop("batch_id")


def stream_payment_alerts(spark: SparkSession, data_dir: str, source_dir: str, cut: str = CUT) -> DataFrame:
    """Payment alerts of new orders, with detectors trained once on the orders before ``cut``."""
    out = work_path(spark, "stream_payment_alerts", source_dir)
    model = saved_detectors(spark, f"{out}/model", lambda: train_detectors(spark, data_dir, cut, "payment_alert_training"))
    return payment_alert_stream(spark, data_dir, source_dir, out, model, cut)
