"""Times without a zone as numbers, whatever the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 to a TIMESTAMP_NTZ."""
    minutes = F.date_diff(ts, F.lit("1970-01-01").cast("date")).cast("bigint") * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
