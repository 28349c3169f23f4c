"""slopewise: lag tables and least-squares trend features on Spark.

Given dated facts per entity, slopewise builds daily or monthly lag tables
for one or many scoring dates, then derives sliding-window sums and trend
features: velocity (the slope of a measure within a window) and acceleration
(the slope of those velocities across windows). Every operator is a
DataFrame-to-DataFrame transformation made of Spark's own expressions.
"""

from slopewise.spec import InvalidSpec, TrendSpec

__all__ = ["InvalidSpec", "TrendSpec"]
