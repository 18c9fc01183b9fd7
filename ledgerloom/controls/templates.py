"""Match ERP accounts against the ERP's standard charts of accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, expr, length, max_by, struct

from ledgerloom.operators.lookup import lookup


def match_templates(accounts: DataFrame, templates: DataFrame) -> DataFrame:
    """Match each account to a template by longest prefix match on the account code.

    Exploding each code into its prefixes allows an equi-join. If several templates share a code,
    the one with the smallest id is used.
    """
    templates_by_code = templates.groupBy(col("code").alias("prefix")).agg(
        F.min(struct("id", "code", "account_type")).alias("template")
    )
    prefixes_expr = (
        "if(code != '', transform(sequence(1, length(code)), n -> left(code, n)), NULL)"
    )
    return (
        accounts.select(
            "id", "code", explode_outer(expr(prefixes_expr)).alias("prefix")
        )
        .transform(lookup, templates_by_code, "prefix", "left")
        .filter("template IS NOT NULL OR prefix IS NULL OR prefix = code")
        .groupBy("id", "code")
        .agg(max_by("template", length("template.code")).alias("template"))
        .selectExpr(
            "id AS account_id",
            "code AS account_code",
            "template.id AS template_id",
            "template.code AS template_code",
            "template.account_type",
            """CASE WHEN template IS NULL THEN 'none'
                    WHEN template.code = code THEN 'exact' ELSE 'prefix' END AS match_kind""",
        )
    )
