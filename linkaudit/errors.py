"""Errors that users can fix by changing the settings or input files."""

from collections.abc import Collection, Iterable


class InputError(ValueError):
    """Raised when an input is missing or lacks the layout or columns a job requires."""


def require_known(label: str, names: Iterable[str], allowed: Collection[str]) -> None:
    """Raise `InputError` listing the unknown names and valid choices if any name is not allowed."""
    if unknown := [name for name in names if name not in allowed]:
        raise InputError(f"unknown {label} {unknown}; choose from {list(allowed)}")
