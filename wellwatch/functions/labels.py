"""Label sets serialized as canonical text, such as `handler="/health",method="GET"`.

Spark cannot use a map as a join or sort key, so label sets are stored in the `label_text` column. It
contains the non-empty labels sorted by name, with backslashes, double quotes and newlines escaped in
the values. Equal label sets always serialize to the same string.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Special characters in label values and their escape sequences.
_ESCAPES = (("\\", r"\\"), ('"', r"\""), ("\n", r"\n"))

# Temporarily replace an escaped backslash with the placeholder `\b`, which is never a valid escape,
# so that it cannot form an escape sequence with the next character.
_UNESCAPES = ((r"\\", r"\b"), (r"\"", '"'), (r"\n", "\n"), (r"\b", "\\"))

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long values.
_LABEL_VALUE_PATTERN = r'(?:[^"\\]++|\\.)*+'


def _apply_replacements(
    text: Column, replacements: tuple[tuple[str, str], ...]
) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _preceding_labels_pattern(name: str) -> str:
    return rf'(?:(?!{re.escape(name)}=")[^"]*+"{_LABEL_VALUE_PATTERN}",)*+'


def format_label_pair(name: Column, value: Column) -> Column:
    """Return `name="value"` with the value escaped, or null if the value is null or empty."""
    pair = F.concat(name, F.lit('="'), _apply_replacements(value, _ESCAPES), F.lit('"'))
    return F.when(value != "", pair)


def label_text_from_map(labels: Column | str) -> Column:
    """Canonical text of a `map<string,string>` of labels."""
    entries = F.sort_array(F.map_entries(labels))
    return F.concat_ws(
        ",",
        F.transform(entries, lambda entry: format_label_pair(entry.key, entry.value)),
    )


def label_text_from_columns(labels: Mapping[str, Column]) -> Column:
    """Serialize labels whose names are known at plan time to canonical text."""
    return F.concat_ws(
        ",", *[format_label_pair(F.lit(name), labels[name]) for name in sorted(labels)]
    )


def extract_label(name: str) -> Column:
    """Extract a label's unescaped value from `label_text`, or an empty string if the label is missing."""
    pattern = rf'\A{_preceding_labels_pattern(name)}{re.escape(name)}="({_LABEL_VALUE_PATTERN})"'
    return _apply_replacements(F.regexp_extract("label_text", pattern, 1), _UNESCAPES)


def drop_label(name: str) -> Column:
    """Return `label_text` with the given label removed."""
    pattern = rf'\A({_preceding_labels_pattern(name)}){re.escape(name)}="{_LABEL_VALUE_PATTERN}",?'
    return F.rtrim(F.regexp_replace("label_text", pattern, "$1"), F.lit(","))


def anchor_pattern(pattern: str) -> str:
    """Anchor a regular expression at both ends, with `.` matching any character except a line feed."""
    return rf"(?d)\A(?:{pattern})\z"


def extract_host(instance: Column | str) -> Column:
    """Extract the host from a `host:port` instance."""
    return F.substring_index(instance, ":", 1)
