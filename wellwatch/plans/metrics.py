"""Metrics exposed by the forecast service and its host agents."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metric names.
UP = "up"
REQUESTS = "http_requests_total"
LATENCY_BUCKETS = "http_request_duration_seconds_bucket"
LATENCY_SUM = "http_request_duration_seconds_sum"
LATENCY_COUNT = "http_request_duration_seconds_count"
CPU_SECONDS = "container_cpu_usage_seconds_total"
MEMORY_BYTES = "container_memory_usage_bytes"
RECEIVED_BYTES = "container_network_receive_bytes_total"
SENT_BYTES = "container_network_transmit_bytes_total"

# Metric name suffixes that identify counters.
COUNTER_SUFFIXES = ("_total", "_bucket", "_sum", "_count")

# Upper bounds of the latency histogram's buckets, in seconds.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    math.inf,
)

# Label values and patterns used to select series.
FORECAST_HANDLER = "/api/v1/forecast"
HOST_ID = "/"
CONTAINER_ID_PATTERN = "/docker/[a-f0-9]{12,}"
CONTAINER_SHORT_ID_PATTERN = "/docker/(.{12}).*"
VIRTUAL_INTERFACE_PATTERN = "lo|.*dummy.*"
CLIENT_ERROR_PATTERN = "4.."
SERVER_ERROR_PATTERN = "5.."


def is_counter() -> Column:
    """Return whether `metric` is a counter, which increases monotonically until its process restarts."""
    matches = F.lit(False)
    for suffix in COUNTER_SUFFIXES:
        matches |= F.col("metric").endswith(suffix)
    return matches
