"""The history of the city dimension: which version of each city row was valid when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystar.operators import extend_positions
from citystar.plans.cities import CITY_KEY, city_rows
from citystar.sources import Warehouse, schemas


def load_edition(wh: Warehouse, demographics: DataFrame, edition: dt.date) -> DataFrame:
    """Bring the stored history up to date with a census edition; return the history.

    City rows that the edition shares with the present version stay valid, new ones begin on its date, and those that it lacks end
    there. A city keeps its id, whatever else changes. Loading an edition again changes nothing; one that is older than the
    latest raises ``ValueError``.
    """
    wh.settle("city_history")
    history = wh.read_or_empty("city_history")
    latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if latest and edition < latest:
        raise ValueError(f"the edition of {edition} is older than the latest, {latest}")
    columns = schemas.CITY_COLUMNS
    rows = extend_positions(history, city_rows(demographics), CITY_KEY, "city_id").select("city_id", *columns)
    present, past = history.where("valid_to IS NULL"), history.where("valid_to IS NOT NULL")
    # One row for each distinct city row of either side; groups treat NULL as a value.
    sides = (present.select("city_id", *columns, "valid_from", F.lit(False).alias("there"))
             .unionByName(rows.select("city_id", *columns, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("there"))))
    versions = sides.groupBy("city_id", *columns).agg(F.min("valid_from").alias("valid_from"), F.max("there").alias("there"))
    day = F.lit(edition)
    dated = versions.withColumns({"valid_to": F.when(~F.col("there"), day), "valid_from": F.coalesce("valid_from", day)}).drop("there")
    names = schemas.CITY_HISTORY.names
    wh.rewrite("city_history", dated.select(*names).unionByName(past.select(*names)))
    return wh.read("city_history")
