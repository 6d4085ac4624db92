"""Synthetic requests in the ledger batch input format."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_ntz_literal
from martwright.functions.draws import DEFAULT_SEED, RandomDraw
from martwright.operators.frames import union_all
from martwright.operators.sampling import sample_rows
from martwright.operators.synthesis import uniform_doubles
from martwright.plans.ledger.updates import HIGHEST_FACTOR, LOWEST_FACTOR
from martwright.plans.synthetic.shop import CONTACT_FIELDS


def _as_requests(
    df: DataFrame, kind: str, request_id: Column, *columns: Column | str
) -> DataFrame:
    return df.select(
        request_id.alias("request_id"), F.lit(kind).alias("kind"), *columns
    )


def make_updates(
    customers: DataFrame,
    products: DataFrame,
    sample_size: int,
    requested_at: datetime,
    last_request_id: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate requests to patch ``sample_size`` distinct customers and reprice as many products.

    Request ids start after ``last_request_id``.
    """

    def sample_requests(
        df: DataFrame, key: str, kind: str, id_offset: int
    ) -> tuple[DataFrame, RandomDraw]:
        rng = RandomDraw(seed, (key,), f"{kind} after {last_request_id}")
        return (
            _as_requests(
                sample_rows(df.select(key), sample_size, rng),
                kind,
                F.col("draw") + id_offset,
                key,
            ),
            rng,
        )

    patches, rng = sample_requests(customers, "customer_id", "patch", last_request_id)
    new_values = (
        F.when(F.col("field_name") == name, generate(rng.fork(name)))
        for name, generate in CONTACT_FIELDS.items()
    )
    patches = patches.withColumn(
        "field_name", rng.fork("field").choice(list(CONTACT_FIELDS))
    )
    patches = patches.withColumn("new_value", F.coalesce(*new_values))

    reprices, rng = sample_requests(
        products, "product_id", "reprice", last_request_id + sample_size
    )
    factor = uniform_doubles(float(LOWEST_FACTOR), float(HIGHEST_FACTOR))(
        rng.fork("factor")
    )
    reprices = reprices.withColumn("factor", factor.cast("decimal(6,4)"))
    return union_all([patches, reprices]).withColumn(
        "requested_at", timestamp_ntz_literal(requested_at)
    )
