"""Estimate temperature from location and time, to impute null or missing readings."""

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import clock, geo
from storepulse.functions.common import is_finite
from storepulse.operators.skew import lookup_join

REGION_KM = 100

# Pseudo-count that shrinks a region's mean residual towards zero when it has few readings.
REGION_PRIOR_READINGS = 3


def estimate_temperature(
    observations: DataFrame, train_until: str | datetime
) -> DataFrame:
    """Return the ``estimated_temperature`` of each geolocated reading from ``train_until`` on.

    A regression on latitude and solar time gives a climate baseline, which is adjusted by the
    smoothed mean residual of the training readings in the same region.
    """
    latitude, longitude, temperature = map(
        F.col, ("latitude", "longitude", "temperature")
    )
    geolocated = observations.filter(
        is_finite(latitude) & is_finite(longitude)
    ).withColumn("region", geo.spatial_cell(latitude, longitude, REGION_KM / 2))
    is_train = F.col("observed_at") < clock.instant(train_until)
    training = geolocated.filter(is_train & is_finite(temperature))

    baseline = _fit_climate(training)
    mean_residual = F.sum(temperature - baseline) / (
        F.count("*") + REGION_PRIOR_READINGS
    )
    region_residuals = training.groupBy("region").agg(mean_residual.alias("departure"))
    estimate = F.round(baseline + F.zeroifnull("departure"), 3)
    return lookup_join(
        geolocated.filter(~is_train), region_residuals, ["region"], "left"
    ).select("obs_id", temperature, estimate.alias("estimated_temperature"))


def _climate_features() -> list[Column]:
    """Return bounded features: powers of sin(latitude) and a cyclical encoding of solar time."""
    sin_lat = F.sin(F.radians("latitude"))
    utc_phase = F.pmod(F.unix_seconds("observed_at"), clock.DAY) / clock.DAY * math.tau
    solar_phase = utc_phase + F.radians("longitude")
    return [
        *(F.pow(sin_lat, n) for n in range(1, 5)),
        F.sin(solar_phase),
        F.cos(solar_phase),
    ]


def _fit_climate(training: DataFrame) -> Column:
    """Fit the regression and return it as a column expression, or 0 if ``training`` is empty."""
    if training.isEmpty():
        return F.lit(0.0)
    features = _climate_features()
    examples = training.select(
        "temperature", array_to_vector(F.array(*features)).alias("features")
    )
    model = LinearRegression(
        labelCol="temperature", solver="normal", regParam=0.01
    ).fit(examples)
    terms = (
        float(weight) * term
        for weight, term in zip(model.coefficients, features, strict=True)
    )
    return sum(terms, F.lit(model.intercept))
