"""Parsing and formatting of the Prometheus text exposition format.

    metric{name="value",other="x"} 1.5e+03 1775616721321

The label set and the trailing timestamp are optional.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grammar of a sample line. Possessive quantifiers keep matching linear on long lines.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_METRIC_NAME_PATTERN = r"[a-zA-Z_:][a-zA-Z0-9_:]*+"
_LABEL_NAME_PATTERN = r"[a-zA-Z_][a-zA-Z0-9_]*+"
_QUOTED_VALUE_PATTERN = r'"(?:[^"\\]++|\\[\\"n])*+"'
_LABEL_PAIR_PATTERN = rf"{_LABEL_NAME_PATTERN}={_QUOTED_VALUE_PATTERN}"
_LABEL_SET_PATTERN = rf"\{{(?:{_LABEL_PAIR_PATTERN}(?:,{_LABEL_PAIR_PATTERN})*+,?)?\}}"
_SAMPLE_VALUE_PATTERN = rf"(?:{DECIMAL_PATTERN}|NaN|[+-]Inf)"
_LINE_PATTERN = rf"\A{_METRIC_NAME_PATTERN}(?:{_LABEL_SET_PATTERN})?[ \t]++{_SAMPLE_VALUE_PATTERN}(?:[ \t]++[+-]?[0-9]++)?\z"


def strip_whitespace(line: Column | str) -> Column:
    """Strip leading and trailing spaces and tabs from `line`."""
    return F.btrim(line, F.lit(" \t"))


def is_data_line(line: Column) -> Column:
    """Check whether a stripped line is neither empty nor a comment."""
    return (line != "") & ~line.startswith("#")


def parse_label_names(line: Column) -> Column:
    """Extract the label names of a stripped line in order, or return null if the line is malformed."""
    names = F.regexp_extract_all(
        line, F.lit(rf"[{{,]({_LABEL_NAME_PATTERN})={_QUOTED_VALUE_PATTERN}"), 1
    )
    return F.when(line.rlike(_LINE_PATTERN), names)


def is_well_formed(label_names: Column) -> Column:
    """Check whether the line parsed into `label_names` matches the grammar and has no duplicate labels."""
    return label_names.isNotNull() & (
        F.size(F.array_distinct(label_names)) == F.size(label_names)
    )


def parse_metric_name(line: Column) -> Column:
    """Extract the metric name from a well-formed line."""
    return F.regexp_extract(line, rf"\A{_METRIC_NAME_PATTERN}", 0)


def parse_label_text(line: Column, label_names: Column) -> Column:
    """Extract canonical label text from a well-formed line, sorted by name and omitting empty labels."""
    pairs = F.regexp_extract_all(
        line, F.lit(rf'[{{,](?:{_LABEL_NAME_PATTERN}=""|({_LABEL_PAIR_PATTERN}))'), 1
    )
    named_pairs = F.arrays_zip(label_names, pairs).cast(
        "array<struct<name:string,pair:string>>"
    )
    return F.array_join(
        F.array_remove(F.sort_array(named_pairs).getField("pair"), ""), ","
    )


def parse_sample_value(line: Column) -> Column:
    """Extract the sample value from a well-formed line."""
    after_labels = F.substring_index(line, "}", -1)
    return F.regexp_extract(after_labels, r"[ \t]++([^ \t]++)", 1).try_cast("double")


def format_line(metric: Column, label_text: Column, value: Column) -> Column:
    """Format a sample as a newline-terminated line whose value round-trips to the same double."""
    label_set = F.when(
        label_text != "", F.concat(F.lit("{"), label_text, F.lit("}"))
    ).otherwise("")
    value_text = (
        F.when(value == math.inf, "+Inf")
        .when(value == -math.inf, "-Inf")
        .otherwise(value.cast("string"))
    )
    return F.concat(metric, label_set, F.lit(" "), value_text, F.lit("\n"))


def parse_bound(text: Column) -> Column:
    """Parse a histogram bucket's upper bound, returning null unless it is a decimal number or `+Inf`."""
    return F.when(
        text.rlike(rf"\A(?:{DECIMAL_PATTERN}|\+Inf)\z"), text.try_cast("double")
    )


def format_bound(bound: float) -> str:
    """Format a histogram bucket's upper bound as an `le` label value."""
    return "+Inf" if bound == math.inf else repr(float(bound))
