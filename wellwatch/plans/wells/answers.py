"""Responses to forecast requests: either a forecast document or a rejection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.operators.frames import union_all
from wellwatch.plans.wells.forecasts import forecast_documents
from wellwatch.plans.wells.requests import (
    ACCEPTED_STATUS,
    is_accepted,
    validate_forecast_requests,
)
from wellwatch.sources.workspace import materialize

FORECAST_DOCUMENT_SCHEMA = (
    "request_id bigint, id_well string, data array<struct<date:string,prod:double>>"
)


def split_responses(
    requests: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return forecast documents for the accepted requests and rejections for the rest."""
    validated = materialize(validate_forecast_requests(requests, catalog))
    rejections = validated.filter(~is_accepted()).select(
        "request_id", "id_well", "status_code", "detail"
    )
    return forecast_documents(validated.filter(is_accepted())), rejections


def combine_responses(documents: DataFrame, rejections: DataFrame) -> DataFrame:
    """Union documents and rejections into a DataFrame with one row per request."""
    return union_all(
        [rejections, documents.withColumn("status_code", F.lit(ACCEPTED_STATUS))]
    )
