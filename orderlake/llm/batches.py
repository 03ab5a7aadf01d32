"""Column functions over Arrow batches of bounded size."""

from __future__ import annotations

from functools import wraps

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def bound_batches() -> None:
    """Limits Arrow batches by bytes, as texts may be long; a limit that the session has stays."""
    spark = SparkSession.getActiveSession()
    if spark is not None and spark.conf.get(BYTES_SETTING, None) is None:
        spark.conf.set(BYTES_SETTING, str(BATCH_BYTES))


def text_function(kind: T.DataType):
    """Makes a function of Arrow arrays a column function that returns ``kind``."""

    def make(function):
        made = F.arrow_udf(function, kind)

        @wraps(function)
        def call(*columns: Column | str) -> Column:
            bound_batches()
            return made(*columns)

        return call

    return make
