"""Alert rule definitions and settings."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from wellwatch.functions.clock import MINUTE
from wellwatch.functions.numbers import COMPARISON_DECIMALS, COMPARISONS
from wellwatch.functions.text import template_fields
from wellwatch.operators.grid import Grid
from wellwatch.plans.alerts import signals
from wellwatch.settings import with_settings

SEVERITIES = ("critical", "warning", "info")


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires alert `name` once `signal` has continuously met `op` and `threshold` for `hold`.

    The signal is rounded to `decimals`, if given, before it is compared. `summary` and `description`
    are templates that may use the `{job}` and `{instance}` placeholders.
    """

    name: str
    signal: Callable[[DataFrame, Grid], DataFrame]
    op: str
    threshold: float
    hold: timedelta
    severity: str
    summary: str
    description: str
    decimals: int | None = None

    def __post_init__(self) -> None:
        if self.op not in COMPARISONS:
            raise ValueError(f"{self.name}: op must be one of {sorted(COMPARISONS)}")
        if type(self.threshold) not in (int, float) or not math.isfinite(
            self.threshold
        ):
            raise ValueError(f"{self.name}: threshold must be a finite number")
        if self.hold < timedelta(0):
            raise ValueError(f"{self.name}: hold must not be negative")
        if self.severity not in SEVERITIES:
            raise ValueError(f"{self.name}: severity must be one of {SEVERITIES}")
        for template in (self.summary, self.description):
            if not isinstance(template, str) or not template_fields(template) <= {
                "job",
                "instance",
            }:
                raise ValueError(
                    f"{self.name}: {template!r} is not a text over {{job}} and {{instance}}"
                )


# Built-in rules. Their descriptions are the messages sent to the on-call team.
API_DOWN = AlertRule(
    name="APIDown",
    signal=signals.health,
    op="==",
    threshold=0,
    hold=MINUTE,
    severity="critical",
    summary="Scrapes of the instance keep failing",
    description="La instancia {instance} lleva mas de 1 minuto sin responder.",
)
HIGH_ERROR_RATE = AlertRule(
    name="HighErrorRate",
    signal=signals.error_ratio,
    op=">",
    threshold=0.05,
    decimals=COMPARISON_DECIMALS,
    hold=2 * MINUTE,
    severity="warning",
    summary="Too many requests end in server errors",
    description="Mas del 5% de los requests estan fallando con 5xx en los ultimos 5 minutos.",
)
HIGH_LATENCY = AlertRule(
    name="HighLatency",
    signal=signals.latency_p95,
    op=">",
    threshold=1,
    decimals=COMPARISON_DECIMALS,
    hold=2 * MINUTE,
    severity="warning",
    summary="The slowest requests take too long",
    description="El percentil 95 de latencia supera 1 segundo en los ultimos 5 minutos.",
)
API_RECOVERED = AlertRule(
    name="APIRecovered",
    signal=signals.health_after_downtime,
    op="==",
    threshold=1,
    hold=5 * MINUTE,
    severity="info",
    summary="The instance is stable again after downtime",
    description=(
        "La API {instance} volvio a estar disponible y lleva 5 minutos estable "
        "despues de un periodo de downtime."
    ),
)
RULES = (API_DOWN, HIGH_ERROR_RATE, HIGH_LATENCY, API_RECOVERED)


def build_rules(settings: Mapping[str, Mapping[str, object]]) -> tuple[AlertRule, ...]:
    """Return the built-in rules with overrides applied, e.g. `{"HighLatency": {"hold_s": 300}}`."""
    if unknown := set(settings) - {rule.name for rule in RULES}:
        raise ValueError(f"unknown alert rules: {sorted(unknown)}")
    allowed_keys = ("threshold", "hold_s", "severity", "summary", "description")
    return tuple(
        with_settings(rule, settings.get(rule.name, {}), allowed_keys) for rule in RULES
    )
