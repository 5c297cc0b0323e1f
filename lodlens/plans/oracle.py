"""DuckDB SQL stating the results of the jobs that plain SQL can express.

The statements live beside the operators they describe; this module only
collects them by job name.  Each runs over the catalog tables registered as
views under their table names.
"""

from ..operators.changes_sql import CHANGES_SQL
from ..operators.criteria_sql import CRITERIA_SQL
from ..operators.structure_sql import STRUCTURE_SQL
from ..sources.mapping_sql import ROWS_TO_TRIPLES_SQL

ORACLE_SQL: dict[str, str] = {
    **CRITERIA_SQL,
    **STRUCTURE_SQL,
    **CHANGES_SQL,
    "rows_to_triples": ROWS_TO_TRIPLES_SQL,
}
