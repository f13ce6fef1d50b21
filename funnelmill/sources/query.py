"""Ad hoc SQL queries over the source tables."""

import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from funnelmill.errors import InvalidParameter
from funnelmill.sources.crm import Source, open_crm
from funnelmill.sources.schemas import SCHEMAS


def query_source(
    spark: SparkSession,
    source: Source,
    query: str,
    values: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return the full result of a query on the source tables, binding ``values`` to its ``:name`` parameters.

    Values are never interpolated into the SQL. The query is wrapped in a subquery, which rules out write statements.
    Raises ``InvalidParameter`` for a write statement or a missing parameter value, table or column.
    """
    crm = open_crm(spark, source)
    tokens = set(re.findall(r"\w+", query.lower()))
    tables = {
        table: crm.read(table)
        for table in SCHEMAS
        if table in tokens and crm.has(table)
    }
    subquery = f"SELECT * FROM (\n{query.strip().rstrip(';')}\n)"
    if tables:
        ctes = ", ".join(f"{table} AS (SELECT * FROM {{{table}}})" for table in tables)
        subquery = f"WITH {ctes} " + subquery.replace("{", "{{").replace("}", "}}")
    try:
        return spark.sql(subquery, args=dict(values or {}), **tables)
    except ParseException as error:
        raise InvalidParameter(
            f"this is not one reading query: {error.getMessage()}"
        ) from error
    except AnalysisException as error:
        raise InvalidParameter(
            f"the query cannot be run: {error.getMessage()}"
        ) from error
