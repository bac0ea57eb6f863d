"""Audit the links between a local catalogue of names and a shared authority registry."""

from linkaudit.session import build_session
from linkaudit.sources.catalog import Inputs

__all__ = ["Inputs", "build_session"]
