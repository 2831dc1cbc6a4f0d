"""Generators for small random tables with many edge cases that are rare in recorded data.

All data is synthetic, including the deliberately malformed dates and scrape lines. It covers ties,
timestamps on tick and hour boundaries, multi-hour gaps, non-finite values and adversarial label values.
"""

import math
from collections.abc import Iterator
from datetime import date, timedelta
from pathlib import Path
from random import Random

from tests.support.tables import timestamp_at, write_input

SPECIAL_NUMBERS = (None, math.nan, math.inf, -math.inf)
WELL_IDS = [f"W-{number}" for number in range(24)] + ["w-1", "W-1 ", "", "Ñ-𝟙"]
BAD_DATES = (
    None,
    "",
    "2026-02-30",
    "0000-01-01",
    "2026-003-1",
    "2026-03-15\n",
    "15-03-2026",
    "2026- 3-1",
)
TARGETS = [(job, f"m{number}:80") for job in ("api", "API", "") for number in (1, 2)]
HANDLERS = ("/api/v1/forecast", "/health", 'a"b\\n,le=', None)
CONTAINER = "/docker/0123456789abcdef"
EDGE_CASE_SERIES = (
    ("up", {"probe": "x"}, 0.0),
    ("", {}, 1.0),
    ("ñ/=%" * 80 + "_total", {}, -1.0),
)
SEVERITIES = ("critical", "warning", "warning", "Warning", None)

# Seconds between consecutive rows of a series. Most are the regular 15 seconds; the rest test boundaries.
SCRAPE_INTERVALS = (15,) * 40 + (
    0.000001,
    7.5,
    14.999999,
    16.5,
    22.5,
    30,
    60,
    285,
    300,
    315,
    1800,
    7500,
)
ARRIVAL_DELAYS = (0, 0.2, 0.2, 0.2, 3, 3, 30, 59, 60, 60.000001, 900, -200)


def write_edge_case_tables(input_dir: Path, seed: int) -> None:
    """Write all raw tables in random row order, adding duplicate rows to every table except `wells`."""
    generators = {
        "wells": _generate_wells,
        "well_updates": _generate_well_updates,
        "well_readings": _generate_well_readings,
        "well_requests": _generate_well_requests,
        "forecast_requests": _generate_forecast_requests,
        "request_log": _generate_request_log,
        "scrapes": _generate_scrapes,
        "metric_samples": _generate_metric_samples,
        "alert_updates": _generate_alert_updates,
        "releases": _generate_releases,
    }
    for name, generate_rows in generators.items():
        random = Random(f"{seed} {name}")
        rows = list(generate_rows(random))
        if name != "wells":
            rows += random.choices(rows, k=len(rows) // 10)
        random.shuffle(rows)
        write_input(input_dir, name, rows[::2])
        write_input(input_dir, name, rows[1::2])


def _random_event_and_arrival_times(random: Random, seconds: float) -> tuple:
    return timestamp_at(seconds), timestamp_at(seconds + random.choice(ARRIVAL_DELAYS))


def _generate_time_offsets(
    random: Random, count: int, intervals: tuple = SCRAPE_INTERVALS
) -> Iterator[float]:
    seconds = random.choice((0, 1500, 3000, 3003.25))
    for _ in range(count):
        yield seconds
        seconds = round(seconds + random.choice(intervals), 6)


def _random_date_string(random: Random, max_offset_days: int = 40) -> str | None:
    if random.random() < 0.1:
        return random.choice(BAD_DATES)
    day = date(2026, 3, 15) + timedelta(
        days=random.randint(-max_offset_days, max_offset_days)
    )
    return random.choice(
        (
            day.isoformat(),
            f"{day.year}-{day.month}-{day.day}",
            f"{day:%Y-%m}-{day.day:2}",
        )
    )


def _random_well_attributes(random: Random) -> tuple:
    return (
        random.choice((None, "North", "South")),
        random.choice([_random_date_string(random)] * 6 + ["0001-01-01", "1582-10-10"]),
        random.choice(
            (
                None,
                "",
                "9999-12-31",
                _random_date_string(random),
                _random_date_string(random, 3000),
            )
        ),
        random.choice(
            (
                180.0,
                3.0,
                12.5,
                0.0,
                -2.0,
                0.004,
                7.123457,
                55.55,
                random.choice(SPECIAL_NUMBERS),
            )
        ),
        random.choice((0.15, 0.5, 0.0, -0.25, 0.00314159, 0.7182818, -0.0271828, 0.01)),
    )


def _random_authorized_flag(random: Random) -> bool | None:
    return random.choice((True,) * 10 + (False, None))


def _generate_wells(random: Random) -> Iterator[tuple]:
    for id_well in WELL_IDS[2:]:
        yield id_well, *_random_well_attributes(random)


def _generate_well_updates(random: Random) -> Iterator[tuple]:
    for update_id in range(120):
        op = random.choice(("upsert", "upsert", "upsert", "delete", "DELETE"))
        times = _random_event_and_arrival_times(random, 30_000 * random.randrange(12))
        yield update_id, *times, op, random.choice(
            WELL_IDS[:-6]
        ), *_random_well_attributes(random)


def _generate_well_readings(random: Random) -> Iterator[tuple]:
    for id_well in WELL_IDS[::2]:
        initial_prod = random.uniform(20, 500)
        decline_rate = random.choice((0, 0.001, 0.004, 0.02, -0.001))
        for days_ago in range(random.choice((2, 3, 40, 220, 220, 220))):
            day = date(2026, 4, 10) - timedelta(days=days_ago)
            for _ in range(random.choice((0, 1, 1, 1, 1, 1, 2))):
                prod = round(
                    initial_prod
                    / (1 + decline_rate * (220 - days_ago))
                    * random.gauss(1, 0.02),
                    2,
                )
                prod = random.choice(
                    (prod,) * 30 + (0.0, -999.0, prod * 10, *SPECIAL_NUMBERS)
                )
                yield id_well, day, prod, timestamp_at(random.randrange(3) * 86_400)


def _generate_well_requests(random: Random) -> Iterator[tuple]:
    for request_id in range(150):
        day = random.choice(
            [_random_date_string(random)] * 12 + ["0001-1-1", "9999-12-31"]
        )
        yield request_id, *_random_event_and_arrival_times(
            random, 1800 * random.randrange(100)
        ), _random_authorized_flag(random), day


def _generate_forecast_requests(random: Random) -> Iterator[tuple]:
    for request_id in range(400):
        times = _random_event_and_arrival_times(
            random, 15_000 * random.randrange(-2, 26)
        )
        start = _random_date_string(random)
        end = random.choice(
            (
                start,
                start,
                _random_date_string(random),
                _random_date_string(random, 400),
            )
        )
        yield request_id, *times, _random_authorized_flag(random), random.choice(
            [*WELL_IDS, None]
        ), start, end


def _generate_request_log(random: Random) -> Iterator[tuple]:
    request_id = 0
    for job, instance in TARGETS[1:5]:
        for seconds in _generate_time_offsets(
            random, 250, (0, 0.5, 2, 5, 7.5, 15) * 25 + (400, 3700)
        ):
            request_id += 1
            is_degraded = seconds // 400 % 2
            status_code = random.choice(
                (200,) * (4 if is_degraded else 40) + (404, 503, 503, None, 99, 600)
            )
            duration = random.choice(
                (0.0, 0.005, 0.1, 1.0, random.expovariate(0.5 if is_degraded else 9))
            )
            duration = random.choice((duration,) * 60 + (-1.0, 80.0, *SPECIAL_NUMBERS))
            handler = random.choice((*HANDLERS[1:], "none", "", "/x/metrics"))
            yield request_id, *_random_event_and_arrival_times(
                random, seconds
            ), job, instance, handler, "GET", status_code, duration


def _simulate_target_scrapes(
    random: Random, count: int
) -> Iterator[tuple[float, bool, list]]:
    """Yield the time offset, up status and `(metric, labels, value)` samples for each scrape of a target."""
    is_up, is_degraded, totals = True, False, {}
    one_second_le = random.choice(("1", "1.0", "1e0"))
    for seconds in _generate_time_offsets(random, count):
        is_up ^= random.random() < (0.02 if is_up else 0.15)
        is_degraded ^= random.random() < 0.03
        if random.random() < 0.02:
            totals = {}
        load = 0 if seconds // 500 % 4 == 3 else random.randrange(1, 20)
        increments = []
        for handler in (HANDLERS[0], HANDLERS[2], None):
            for status, weight in (
                ("2xx", 19),
                ("5xx", 9 if is_degraded else 1),
                ("404", 0),
                ("5x", 0),
            ):
                increments.append(
                    (
                        "http_requests_total",
                        {"handler": handler, "status": status},
                        load * weight,
                    )
                )
            one_second_weight = 3 if is_degraded else 19
            for le, weight in (
                ("0.1", 2),
                (one_second_le, one_second_weight),
                ("5", 20),
                ("+Inf", 20),
                ("Inf", 50),
            ):
                bucket_labels = {"handler": handler, "le": le}
                increments.append(
                    (
                        "http_request_duration_seconds_bucket",
                        bucket_labels,
                        load * weight,
                    )
                )
            increments.append(
                ("http_request_duration_seconds_count", {"handler": handler}, load * 20)
            )
            increments.append(
                ("http_request_duration_seconds_sum", {"handler": handler}, load * 1.25)
            )
        for labels in (
            {"id": CONTAINER, "name": "x\ny"},
            {"id": CONTAINER + "0"},
            {"id": CONTAINER + "\n"},
        ):
            increments.append(("container_cpu_usage_seconds_total", labels, load / 8))
            increments.append(
                ("container_memory_usage_bytes", labels, random.randrange(-900, 1000))
            )
        for interface in ("eth0", "lo", "lo2", "a\ndummy", None):
            direction = "receive" if interface else "transmit"
            increments.append(
                (
                    f"container_network_{direction}_bytes_total",
                    {"id": "/", "interface": interface},
                    load,
                )
            )

        samples = []
        for index, (metric, labels, delta) in enumerate(increments):
            totals[index] = totals.get(index, 0.0) + delta
            if random.random() > 0.01:
                samples.append((metric, labels, totals[index]))
        yield seconds, is_up, samples


def _shuffle_labels(random: Random, labels: dict) -> list[tuple]:
    entries = [*labels.items(), *random.choice(([], [], [("zone", "")]))]
    return random.sample(entries, len(entries))


def _generate_metric_samples(random: Random) -> Iterator[tuple]:
    for job, instance in TARGETS[1:]:
        for seconds, is_up, samples in _simulate_target_scrapes(random, 170):
            extra_samples = [("up", {}, float(is_up)), *EDGE_CASE_SERIES]
            for metric, labels, value in extra_samples + (samples if is_up else []):
                for attempt in range(random.choice((1,) * 60 + (2, 3))):
                    clean_weight = 3 if attempt else 400
                    sent_value = random.choice(
                        (value,) * clean_weight + (value + 2, -1.0, *SPECIAL_NUMBERS)
                    )
                    series = metric, job, instance, _shuffle_labels(random, labels)
                    yield *series, *_random_event_and_arrival_times(
                        random, seconds
                    ), sent_value


EDGE_CASE_LINES = (
    "",
    " \t# remark",
    "up 5",
    "long" * 80 + " 1",
    "twice 1\ntwice{} 2",
    '\tjob:rate{a1="x",a="}, #",b="",} -.5E+1 -17 ',
    'same{a="1",a=""} 1',
    'tricky{a=",b=",c="\\\\"} +Inf',
    "comma{,} 1",
    'escape{a="\\t"} 1',
    'blank{a="1", b="2"} 1',
    "9lives 1",
    "no_value",
    "suffix 1d",
    "lower nan",
    "special NaN",
    "time 1 1.5",
    "carriage 1\r",
)


def _generate_scrapes(random: Random) -> Iterator[tuple]:
    def format_sample_line(metric: str, labels: dict, value: float) -> str:
        escapes = str.maketrans({"\\": "\\\\", '"': '\\"', "\n": "\\n"})
        entries = _shuffle_labels(random, labels)
        pairs = [
            f'{name}="{(text or "").translate(escapes)}"' for name, text in entries
        ]
        return f"{metric}{{{','.join(pairs)}}} {value}"

    for job, instance in TARGETS[1:5]:
        for seconds, is_up, samples in _simulate_target_scrapes(random, 170):
            lines = [format_sample_line(*sample) for sample in samples] + random.sample(
                EDGE_CASE_LINES, 3
            )
            body = random.choice(["\n".join(lines)] * 60 + [None, ""])
            yield *_random_event_and_arrival_times(
                random, seconds
            ), job, instance, is_up, body


def _generate_alert_updates(random: Random) -> Iterator[tuple]:
    scenarios = {
        "steady": (("firing",) * 200 + ("resolved",), (60, 60, 120, 285)),
        "flapping": (
            ("firing", "firing", "resolved", "pending", "Firing"),
            (0, 1, 15, 30, 45, 200, 300, 315, 900),
        ),
    }
    for job, instance in [
        *TARGETS,
        ("api", None),
        ("api", ""),
        ("db", ":80"),
        ("db", "m3"),
    ]:
        for alertname in ("Down", "Slow", "Full"):
            for severity in random.sample(SEVERITIES, random.randrange(3)):
                states, intervals = scenarios[
                    "steady" if alertname == "Full" else "flapping"
                ]
                for seconds in _generate_time_offsets(
                    random, random.choice((1, 5, 90)), intervals
                ):
                    description = random.choice((None, "é.", f"{instance} {seconds}."))
                    alert_key = job, alertname, instance, severity
                    yield *_random_event_and_arrival_times(
                        random, seconds
                    ), *alert_key, random.choice(states), timestamp_at(
                        0
                    ), 1.0, "", description


def _generate_releases(random: Random) -> Iterator[tuple]:
    for release_id in range(120):
        target = random.choice([*TARGETS, ("api", "unscraped:80")])
        version = random.choice((None, "", "latest", "a1", "a1", "A1", "a1 ", "b2"))
        yield release_id, *_random_event_and_arrival_times(
            random, random.randrange(-600, 12_000, 300)
        ), *target, version
