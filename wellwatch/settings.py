"""Apply user settings to the library's frozen, self-validating defaults."""

from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import timedelta
from typing import TypeVar

Defaults = TypeVar("Defaults")

_SECONDS_SUFFIX = "_s"


def with_settings(
    defaults: Defaults, settings: Mapping[str, object], allowed_keys: Collection[str]
) -> Defaults:
    """Return a copy of a dataclass with `settings` applied. Keys ending in `_s` are durations in seconds."""
    if not isinstance(settings, Mapping):
        raise ValueError(f"expected a table of settings, not {settings!r}")
    overrides = {}
    for name, value in settings.items():
        if name not in allowed_keys:
            raise ValueError(
                f"unknown setting {name!r}; use one of {sorted(allowed_keys)}"
            )
        if not name.endswith(_SECONDS_SUFFIX):
            overrides[name] = value
        elif type(value) is int:
            overrides[name.removesuffix(_SECONDS_SUFFIX)] = timedelta(seconds=value)
        else:
            raise ValueError(f"{name} must be a whole number of seconds")
    return replace(defaults, **overrides)
