"""keelson: profile, prepare, model and score labelled tables on Spark.

Every operator is a function from DataFrame to DataFrame (or Column to Column)
built from Spark SQL expressions, so Catalyst can prune, push down and fuse
it into whole-stage code.  Column names, mappings and learner settings come
from a :class:`keelson.presets.TableSpec`; the passenger-survival constants
are one preset of it.
"""

from keelson.presets import PASSENGERS, TableSpec

__all__ = ["PASSENGERS", "TableSpec"]
