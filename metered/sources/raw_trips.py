"""Reading raw trip files into one frame with declared column types.

A month arrives as several Parquet deliveries whose physical layouts differ:
integer widths, column order and the set of optional columns vary by feed.
Each delivery is scanned with its own footer schema, conformed to the
declared types, and the deliveries are stacked by column name. No shuffle
is involved; filters placed on the result are pushed into every scan.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine columns the cleaning job needs, with their declared Spark types.
REQUIRED_COLUMNS = {
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "pulocationid": "int",
    "dolocationid": "int",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
}

# Optional columns with a declared type of their own; every other integer
# column becomes bigint and everything else passes through unchanged.
DECLARED_OPTIONAL = {"ratecodeid": "double"}

# Column order of a conformed month: the standard trip record layout. Columns
# a delivery adds beyond these follow in order of first appearance.
TRIP_COLUMN_ORDER = (
    "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "ratecodeid", "store_and_fwd_flag", "pulocationid", "dolocationid",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
    "cbd_congestion_fee",
)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def declared_type(name: str, current: T.DataType) -> str | None:
    """Declared Spark SQL type of a raw column, or None to keep it as read."""
    key = name.lower()
    if key in REQUIRED_COLUMNS:
        return REQUIRED_COLUMNS[key]
    if key in DECLARED_OPTIONAL:
        return DECLARED_OPTIONAL[key]
    if isinstance(current, _INTEGRAL):
        return "bigint"
    return None


def conform_raw(df: DataFrame, require: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Lower-case names and cast to the declared types.

    Narrowing casts (bigint ids to int) use ``try_cast``: an id that does not
    fit the declared type becomes null and the presence rule drops the trip,
    instead of failing the whole month.
    """
    seen: dict[str, str] = {}
    for name in df.columns:
        key = name.lower()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {name!r} differ only by case")
        seen[key] = name
    missing = [c for c in require if c not in seen]
    if missing:
        raise ValueError(f"raw trip file lacks required columns {missing}")

    out = []
    for field in df.schema.fields:
        key = field.name.lower()
        target = declared_type(key, field.dataType)
        col = F.col(f"`{field.name}`")
        if target is not None and target != field.dataType.simpleString():
            col = col.try_cast(target) if target == "int" else col.cast(target)
        out.append(col.alias(key))
    return df.select(*out)


def stack_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames by column name; a column missing from one is null there.

    Known trip columns come first in the standard layout order, so the
    result does not depend on the order the deliveries are listed in.
    """
    if not frames:
        raise ValueError("no raw trip sources given")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    known = [c for c in TRIP_COLUMN_ORDER if c in stacked.columns]
    extra = [c for c in stacked.columns if c not in TRIP_COLUMN_ORDER]
    return stacked.select(*known, *extra)


def read_raw_trips(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Read every raw delivery of a month as one conformed frame R.

    ``paths`` lists Parquet datasets (files or folders), one per delivery;
    each is read with its own schema, so layouts may differ between them.
    Rows are neither filtered nor de-duplicated.
    """
    if isinstance(paths, str):
        paths = [paths]
    return stack_by_name([conform_raw(spark.read.parquet(p)) for p in paths])
