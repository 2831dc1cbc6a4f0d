"""Bulk validation of API requests. An invalid request gets a status code and never fails a job."""

from collections.abc import Sequence
from http import HTTPStatus
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.dates import parse_date
from wellwatch.functions.text import fill_template
from wellwatch.operators.joins import as_of_join, lookup_join

ACCEPTED_STATUS = HTTPStatus.OK.value

# Client-facing error messages. API clients match on this text.
NOT_AUTHORIZED_MESSAGE = "No se pudo validar la API Key"
UNKNOWN_WELL_MESSAGE = "No existe el pozo {id_well}"
INVALID_DATE_MESSAGE = "Formato de fecha inválido en {parameter}. Use YYYY-MM-DD"
REVERSED_RANGE_MESSAGE = "La fecha de inicio no puede ser posterior a la fecha de fin"


class ValidationRule(NamedTuple):
    """A condition for rejecting a request. `detail` is a template filled from the request's columns."""

    fails: Column
    status: HTTPStatus
    detail: str


def is_accepted() -> Column:
    """Return a predicate for requests that passed all validation rules."""
    return F.col("status_code") == ACCEPTED_STATUS


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per `request_id`."""
    return requests_df.dropDuplicates(["request_id"])


def validate_well_requests(requests_df: DataFrame) -> DataFrame:
    """Add `status_code`, `detail` and, if accepted, `query_date` to active-well requests."""
    parsed_df = requests_df.withColumn("query_date", parse_date(F.col("date_query")))
    rules = [
        _require_authorized(),
        _require_parameter("date_query"),
        _require_valid_date("date_query", "query_date"),
    ]
    return _apply_rules(parsed_df, rules, parsed_columns=["query_date"])


def lookup_wells(
    requests_df: DataFrame, catalog_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each request to its catalog record on `id_well`."""
    return lookup_join(requests_df, catalog_df, ["id_well"], how)


def validate_forecast_requests(
    requests_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Add the well's parameters, `status_code`, `detail` and, if accepted, the parsed date range."""
    joined_df = lookup_wells(
        _with_parsed_range(requests_df), catalog_df.drop("name"), "left"
    )
    return _apply_rules(
        joined_df, _forecast_rules(), parsed_columns=["start_date", "end_date"]
    )


def accepted_forecast_requests(
    requests_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Return the requests that pass all rules, with the well's parameters and the parsed date range."""
    return _filter_valid_requests(
        lookup_wells(_with_parsed_range(requests_df), catalog_df.drop("name")),
        _forecast_rules(),
    )


def accepted_as_of_request(requests_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Join each request to the catalog version in effect at request time and keep the valid requests."""
    versions_df = entries_df.selectExpr(
        "id_well", "ts AS since", "update_id", "base_prod", "daily_decline"
    )
    joined_df = as_of_join(requests_df, "ts", versions_df, "since", ["id_well"])
    return _filter_valid_requests(_with_parsed_range(joined_df), _forecast_rules())


def _with_parsed_range(requests_df: DataFrame) -> DataFrame:
    return requests_df.withColumns(
        {
            "start_date": parse_date(F.col("date_start")),
            "end_date": parse_date(F.col("date_end")),
        }
    )


def _forecast_rules() -> list[ValidationRule]:
    return [
        _require_authorized(),
        *[
            _require_parameter(parameter)
            for parameter in ("id_well", "date_start", "date_end")
        ],
        ValidationRule(
            F.col("base_prod").isNull(), HTTPStatus.NOT_FOUND, UNKNOWN_WELL_MESSAGE
        ),
        _require_valid_date("date_start", "start_date"),
        _require_valid_date("date_end", "end_date"),
        ValidationRule(
            F.col("start_date") > F.col("end_date"),
            HTTPStatus.BAD_REQUEST,
            REVERSED_RANGE_MESSAGE,
        ),
    ]


def _require_authorized() -> ValidationRule:
    return ValidationRule(
        ~F.col("authorized").eqNullSafe(True),
        HTTPStatus.FORBIDDEN,
        NOT_AUTHORIZED_MESSAGE,
    )


def _require_parameter(parameter: str) -> ValidationRule:
    return ValidationRule(
        F.col(parameter).isNull(), HTTPStatus.UNPROCESSABLE_ENTITY, parameter
    )


def _require_valid_date(parameter: str, parsed_column: str) -> ValidationRule:
    detail = INVALID_DATE_MESSAGE.format(parameter=parameter)
    return ValidationRule(F.col(parsed_column).isNull(), HTTPStatus.BAD_REQUEST, detail)


def _filter_valid_requests(
    requests_df: DataFrame, rules: Sequence[ValidationRule]
) -> DataFrame:
    """Keep the requests that pass all rules. Order is irrelevant here, so Spark can push down each filter."""
    for rule in rules:
        requests_df = requests_df.filter(~rule.fails)
    return requests_df


def _apply_rules(
    requests_df: DataFrame,
    rules: Sequence[ValidationRule],
    parsed_columns: Sequence[str],
) -> DataFrame:
    """Set status and detail from the first failing rule, and null the parsed columns of rejected requests."""
    status = F.lit(ACCEPTED_STATUS)
    detail = F.lit(None).cast("string")
    for rule in reversed(rules):
        status = F.when(rule.fails, rule.status.value).otherwise(status)
        detail = F.when(rule.fails, fill_template(rule.detail)).otherwise(detail)
    validated_df = requests_df.withColumns({"status_code": status, "detail": detail})
    return validated_df.withColumns(
        {name: F.when(is_accepted(), F.col(name)) for name in parsed_columns}
    )
