"""Infer the historical period that each wiki article covers, using Spark."""

from whenabouts.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
