"""Scalar helpers: calendar arithmetic and least-squares closed forms."""

from slopewise.functions import dates, fits

__all__ = ["dates", "fits"]
