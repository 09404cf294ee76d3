"""Named jobs: each binds operators to a folder of Parquet tables.

Every job takes ``(spark, folder)`` plus optional parameters and returns a
DataFrame. Jobs that change state also write the new tables to a fresh folder
below the shared working folder (see ``boxoffice.session``) and return the
outcome table read back from there.
"""

import datetime as dt

from boxoffice import DEFAULT_AS_OF_TEXT

# The business day the jobs judge by when none is given: the day after the
# request window of the logs.
DEFAULT_AS_OF = dt.date.fromisoformat(DEFAULT_AS_OF_TEXT)
