"""Trailing calendar windows as equi-joins.

"Events of the customer dated from month m minus 3 months to m" would be a
range join (a nested loop over facts).  Instead each event is expanded to
the few month starts whose window contains it, then counted per
(customer, month) and equi-joined: linear in the events.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def months_seeing_event(event_date: Column, months_back: int = 3) -> Column:
    """Array of month starts m with m - ``months_back`` months <= event_date <= m."""
    first_month = F.trunc(event_date, "MM")
    earliest = F.when(F.dayofmonth(event_date) == 1, first_month).otherwise(F.add_months(first_month, 1))
    latest = F.add_months(first_month, months_back)
    return F.sequence(earliest, latest, F.expr("INTERVAL 1 MONTH"))
