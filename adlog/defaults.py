"""Default date parameters for queries. The library never reads the system clock."""

from datetime import date, datetime

RUN_DATE = date(2024, 7, 14)
RUN_TIME = datetime(2024, 7, 14, 6)
LAST_LOADED_DAY = date(2024, 5, 31)
KEEP_DAYS = 180
