"""Row-preserving staging projection of a source table."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bestiary.functions.casts import as_flag
from bestiary.functions.names import quoted


def stage(
    df: DataFrame, columns: Mapping[str, str], flags: Collection[str] = ()
) -> DataFrame:
    """Select, reorder and rename columns, and convert numeric flags to booleans.

    ``columns`` maps each output name to its source column, which may be a reserved word such as
    ``order``. ``flags`` contains output names. No rows are dropped or corrected.
    """
    exprs = {name: col(quoted(source)) for name, source in columns.items()}
    exprs |= {name: as_flag(exprs[name]) for name in flags}
    return df.select(*exprs.values()).toDF(*exprs)
