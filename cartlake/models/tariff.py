"""Estimate the freight tariff from sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weight and distance are treated as collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_tariff(shipments: DataFrame) -> DataFrame:
    """Fit freight = base_fee + per_kg * kg + per_km * km by least squares; coefficients are null if not unique.

    With two predictors, the normal equations have a closed-form solution in terms of the covariances,
    which Spark computes in a single numerically stable pass.
    """
    valid_shipments = shipments.filter(
        F.col("km").isNotNull() & (F.col("weight_g") > 0) & (F.col("freight_value") > 0)
    )
    moments = valid_shipments.select(
        (F.col("weight_g") / 1000).alias("kg"),
        "km",
        F.col("freight_value").alias("fee"),
    ).agg(
        F.count("*").alias("item_count"),
        # Floating-point error can give a constant column a variance slightly above 0.
        ((F.min("kg") < F.max("kg")) & (F.min("km") < F.max("km"))).alias("both_vary"),
        *(F.avg(name).alias(name) for name in ("kg", "km", "fee")),
        *(F.var_pop(name).alias(f"{name}_{name}") for name in ("kg", "km", "fee")),
        *(
            F.covar_pop(x, y).alias(f"{x}_{y}")
            for x, y in (("kg", "km"), ("kg", "fee"), ("km", "fee"))
        ),
    )
    var_kg, var_km, cov_kg_km, cov_kg_fee, cov_km_fee = map(
        F.col, ("kg_kg", "km_km", "kg_km", "kg_fee", "km_fee")
    )
    determinant = var_kg * var_km - cov_kg_km * cov_kg_km
    divisor = F.when(
        F.col("both_vary") & (determinant > _COLLINEARITY_TOLERANCE * var_kg * var_km),
        determinant,
    )
    rates = moments.withColumns(
        {
            "per_kg": (cov_kg_fee * var_km - cov_km_fee * cov_kg_km) / divisor,
            "per_km": (cov_km_fee * var_kg - cov_kg_fee * cov_kg_km) / divisor,
        }
    )
    per_kg, per_km = F.col("per_kg"), F.col("per_km")
    residual_variance = F.col("fee_fee") - per_kg * cov_kg_fee - per_km * cov_km_fee
    return rates.select(
        "item_count",
        (F.col("fee") - per_kg * F.col("kg") - per_km * F.col("km")).alias("base_fee"),
        per_kg,
        per_km,
        F.when(residual_variance < 0, 0.0)
        .otherwise(F.sqrt(residual_variance))
        .alias("rmse"),
    )
