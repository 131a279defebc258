"""Display keys of alert scopes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def alert_key(rule_id: Column | str, scope_space: Column | str, scope_region: Column | str) -> Column:
    """``rule--space--region`` with absent parts empty.

    Only for display: different scopes can give the same string, so grouping
    always uses the three columns.
    """
    c = [F.col(x) if isinstance(x, str) else x for x in (rule_id, scope_space, scope_region)]
    return F.concat_ws("--", *[F.coalesce(x, F.lit("")) for x in c])
