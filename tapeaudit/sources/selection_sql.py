"""Reference SQL (DuckDB dialect) for picking one series' files by name and concatenating them.

They state what the default selection returns (the default series and month
range of the combine job). The test suite compares the Spark queries with them;
the engine never executes them.
"""

from __future__ import annotations

import re

from tapeaudit.operators.audit_sql import BAR_RECORDS_CTE
from tapeaudit.plans.combine import DEFAULT_MONTHS, DEFAULT_SERIES

_NAME = (
    r"(?i)^" + re.escape(DEFAULT_SERIES["symbol"]) + "-" + re.escape(DEFAULT_SERIES["interval"])
    + r"-([0-9]{4})-(0[1-9]|1[0-2])(-part([0-9]+))?\.csv$"
)
_LO = int(DEFAULT_MONTHS[0][:4]) * 12 + int(DEFAULT_MONTHS[0][5:]) - 1
_HI = int(DEFAULT_MONTHS[1][:4]) * 12 + int(DEFAULT_MONTHS[1][5:]) - 1
_BASE = "regexp_extract(path, '([^/]*)$', 1)"

SELECT_MONTH_RANGE_SQL = f"""
WITH named AS (
  SELECT path, {_BASE} AS name FROM extracted_files WHERE regexp_matches({_BASE}, '{_NAME}')
),
parsed AS (
  SELECT path, name,
    CAST(regexp_extract(name, '{_NAME}', 1) AS INTEGER) AS year,
    CAST(regexp_extract(name, '{_NAME}', 2) AS INTEGER) AS month,
    coalesce(TRY_CAST(nullif(regexp_extract(name, '{_NAME}', 4), '') AS INTEGER), 1) AS part
  FROM named
)
SELECT path, year, month, part,
  row_number() OVER (ORDER BY year, month, part, name, path) AS rank
FROM parsed WHERE year * 12 + month - 1 BETWEEN {_LO} AND {_HI}
"""

CONCAT_BARS_SQL = f"""WITH {BAR_RECORDS_CTE.strip()}
SELECT row_number() OVER (ORDER BY year, month, part, file_name, file_path, line_no) AS seq,
  file_name, row_no, fields
FROM records
WHERE n_fields = 12 AND regexp_matches(file_name, '{_NAME}') AND year * 12 + month - 1 BETWEEN {_LO} AND {_HI}
"""
