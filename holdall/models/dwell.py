"""Log-normal handling times for the steps from check-in to make-up."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdall.operators.handling import dwells
from holdall.sources.tables import save
from holdall.vocabulary import MAKEUP_ARRIVED, STAGE_RANKS

# The 90th percentile of the standard normal distribution.
_Z_90 = 1.2815515655446004


def fit_dwell_lognormal(scans: DataFrame, output: str) -> DataFrame:
    """Fit `mu` and `sigma` per airport and step by maximum likelihood, and save the model.

    Steps after make-up are excluded because their duration depends on the aircraft, not handling.
    """
    handling_stages = [
        stage
        for stage, rank in STAGE_RANKS.items()
        if rank <= STAGE_RANKS[MAKEUP_ARRIVED]
    ]
    log_seconds = F.log("seconds")
    all_equal = F.min("seconds") == F.max("seconds")
    model = (
        dwells(scans.filter(F.col("event_type").isin(handling_stages)))
        .groupBy("airport", "from_rank")
        .agg(
            F.count("*").alias("dwells"),
            F.avg(log_seconds).alias("mu"),
            F.when(all_equal, 0.0).otherwise(F.stddev_pop(log_seconds)).alias("sigma"),
        )
        .filter(F.col("dwells") >= 2)
        .withColumn("model_p50_sec", F.exp("mu"))
        .withColumn("model_p90_sec", F.exp(F.col("mu") + _Z_90 * F.col("sigma")))
    )
    return save(model, f"{output}/dwell_model")
