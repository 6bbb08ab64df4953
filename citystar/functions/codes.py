"""Decoders for code and label fields."""

from __future__ import annotations

from pyspark.sql import Column

from citystar.functions.text import piece, strip_white_space


def state_from_region(region: Column) -> Column:
    """``US-NV`` gives ``NV``: the second ``-`` piece, stripped; NULL without a ``-``."""
    return strip_white_space(piece(region, "-", 1))


def port_name(label: Column) -> Column:
    """First comma piece of a port label, stripped of white space."""
    return strip_white_space(piece(label, ",", 0))


def port_region(label: Column) -> Column:
    """Second comma piece of a port label, stripped; NULL without a comma, later pieces dropped."""
    return strip_white_space(piece(label, ",", 1))
