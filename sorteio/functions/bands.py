"""Age bands of customers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels, youngest first; they use an en dash (U+2013).
AGE_BANDS = ("18–25", "26–35", "36–45", "46–60", "60+")


def age_band(age: Column | str) -> Column:
    """Band of an age: <=25, <=35, <=45, <=60, above 60; NULL age gives NULL."""
    a = F.col(age) if isinstance(age, str) else age
    return (F.when(a.isNull(), F.lit(None).cast("string"))
            .when(a <= 25, AGE_BANDS[0])
            .when(a <= 35, AGE_BANDS[1])
            .when(a <= 45, AGE_BANDS[2])
            .when(a <= 60, AGE_BANDS[3])
            .otherwise(AGE_BANDS[4]))
